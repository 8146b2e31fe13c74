"""Deal rows to shards on a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring, and a row belongs to the first
shard clockwise from the hash of its key.  No shard takes more than its share:
once it is full, further rows continue clockwise to the next shard with room.
Shards therefore differ by one row at most, and when one is added most rows
stay where they were.

The ring has ``PLACES`` places, so all that decides where rows go is how many
rows each place has.  That count is the only thing planned outside the
cluster; each row then looks up its own place.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = 1 << 14
VIRTUAL_NODES = 64

_PLAN = "place int, low bigint, high bigint, shard int, slot bigint"


def _ring(df: DataFrame, shards: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node, clockwise."""
    nodes = df.sparkSession.range(shards * VIRTUAL_NODES).select(
        F.pmod(F.xxhash64(F.lit("shard"), F.col("id")), F.lit(PLACES)).cast("int"),
        (F.col("id") / VIRTUAL_NODES).cast("int"),
    )
    return sorted(map(tuple, nodes.collect()))


def _plan(counts: dict[int, int], ring: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each place go to which shard, and from which slot on.

    All rows first ask the shard they meet first; those that find it full ask
    the next one with room, and so on, so near rows come before far ones.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    waiting = [(place, 0, n, bisect_left(ring, (place, 0)) % len(ring)) for place, n in sorted(counts.items())]
    plan = []
    while waiting:
        left = []
        for place, low, high, node in waiting:
            shard = ring[node][1]
            taken = min(high - low, room[shard] - filled[shard])
            if taken:
                plan.append((place, low, low + taken, shard, filled[shard]))
                filled[shard] += taken
            if low + taken < high:
                left.append((place, low + taken, high, node))
        free = [i for i, (_, shard) in enumerate(ring) if filled[shard] < room[shard]]
        waiting = [(place, low, high, free[bisect_left(free, node) % len(free)]) for place, low, high, node in left]
    return plan


def assign_shards(df: DataFrame, keys: list[str], shards: int) -> DataFrame:
    """``df`` with shard (0 to ``shards`` - 1) and slot, the row's number in its shard from 0 on.

    ``keys`` decide the place on the ring; null is a key like any other.  Rows
    with equal keys start at the same place, so a key that repeats without end
    should get a further column beside it.  Columns that ``df`` already has
    under the two names are replaced.  All columns travel through one shuffle
    and break ties between equal keys: give it narrow columns that can be
    ordered, and join wide ones later.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(PLACES)).cast("int")
    counts = dict(map(tuple, df.select(place.alias("at")).groupBy("at").count().collect()))
    plan = df.sparkSession.createDataFrame(_plan(counts, _ring(df, shards), shards), _PLAN)
    rows = df.select(
        place.alias("at"),
        F.xxhash64(*keys).alias("key"),
        F.struct(*(df[c] for c in df.columns if c not in ("shard", "slot"))).alias("row"),
    )
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("at").orderBy("key", "row")) - 1)
    # The plan has a row for each place and a few for each shard that filled up.
    inside = (F.col("at") == F.col("place")) & (F.col("nth") >= F.col("low")) & (F.col("nth") < F.col("high"))
    placed = rows.join(F.broadcast(plan), inside)
    return placed.select("row.*", "shard", (F.col("slot") + F.col("nth") - F.col("low")).alias("slot"))
