"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.sources import stored


def _stars(links: DataFrame, centre: str, other: str) -> DataFrame:
    """Every link with the smallest node that its ``centre`` touches, itself included."""
    least = links.groupBy(centre).agg(F.min(other).alias("least"))
    return links.join(least, centre).withColumn("least", F.least("least", centre))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Both keep
    components as they are and turn them into stars in a few rounds, whatever
    their size; no component is ever gathered in one task.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _stars(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = _stars(wide, "a", "b")
        links = stored(
            near.select("a", F.col("least").alias("b"))
            .unionByName(near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
