"""Shards are even, slots have no gaps, and a new shard moves few rows."""

from pyspark.sql import functions as F

from ledgerspan.llm.hash_ring import PLACES, _ring, assign_shards


def _walked(places, ring, shards):
    """The shard and slot of each row, from walking the ring row by row; ``places`` has them in order."""
    room = [len(places) // shards + (s < len(places) % shards) for s in range(shards)]
    filled, found = [0] * shards, {}
    waiting = [(row, next((i for i, node in enumerate(ring) if node[0] >= place), 0)) for row, place in enumerate(places)]
    while waiting:
        turned_away = []
        for row, at in waiting:
            shard = ring[at][1]
            if filled[shard] < room[shard]:
                found[row] = (shard, filled[shard])
                filled[shard] += 1
            else:
                turned_away.append((row, at))
        waiting = []
        for row, at in turned_away:
            while filled[ring[at][1]] == room[ring[at][1]]:
                at = (at + 1) % len(ring)
            waiting.append((row, at))
    return [found[row] for row in range(len(places))]


def test_same_as_walking_row_by_row(spark):
    # A third of the rows share one key, so their shard and those after it overflow.
    rows = spark.range(1_500).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key"), "id")
    hashed = F.xxhash64("key")
    placed = assign_shards(rows, ["key"], 6).withColumn("place", F.pmod(hashed, F.lit(PLACES)))
    placed = placed.orderBy("place", hashed, "id").collect()
    assert [(r.shard, r.slot) for r in placed] == _walked([r.place for r in placed], _ring(rows, 6), 6)


def test_even_shards_and_few_moves(spark):
    rows = spark.range(20_003).withColumn("shard", F.lit("clashes"))
    before, after = (assign_shards(rows, ["id"], n).cache() for n in (16, 17))
    for placed, shards in ((before, 16), (after, 17)):
        sizes = placed.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m"))
        sizes = sizes.collect()
        assert sorted(r.shard for r in sizes) == list(range(shards))
        assert {r.n for r in sizes} <= {20_003 // shards, 20_003 // shards + 1}
        assert all(r.n == r.d == r.m + 1 for r in sizes)
    moved = before.join(after.withColumnRenamed("shard", "new"), "id").where("shard <> new").count()
    assert moved / 20_003 < 0.2  # at least 1/17 has to move; a plain modulus moves 16/17


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a")] * 5 + [(3, None)] * 6, "id long, place string")
    placed = assign_shards(rows, ["id"], 4).collect()
    assert len(placed) == 11 and len({(r.shard, r.slot) for r in placed}) == 11
    assert assign_shards(rows.limit(0), ["id"], 4).collect() == []
