"""Packing text ids while rows are moved."""

from __future__ import annotations

import datetime as dt

from ledgerspan.functions import packed_id, unpacked_id
from ledgerspan.operators import checks as C
from ledgerspan.plans import metrics as X
from ledgerspan.plans import model as M


def test_packed_ids_come_back_and_hashes_take_half_the_room(spark):
    """Made-up ids: hashes, and text that only looks like one."""
    ids = ["00ff" * 8, "00FF" * 8, "0ff", "", "ab", "AB", "aB", "not_informed", "é ", "\x01ab", "zz", None]
    got = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("p"))
    rows = got.select("id", "p", unpacked_id("p").alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({bytes(r.p) for r in rows if r.p is not None}) == len(ids) - 1
    assert len(rows[0].p) == 17


def test_repeated_combinations_keep_their_text(spark):
    rows = [("AB", 1), ("AB", 1), ("ab", 1), ("ab", 2), (None, 3), (None, 3)]
    found = C.unique_combination(spark.createDataFrame(rows, "id string, n int"), ["id", "n"])
    assert sorted(map(tuple, found.collect()), key=str) == [("AB", 1, 2), (None, 3, 2)]
    assert found.columns == ["id", "n", "row_count"]


def test_staging_and_activity_move_packed_ids(spark):
    """Every shuffle of the counts, and of the windows of active users, carries ids as bytes."""
    logs = spark.createDataFrame([(dt.date(2024, 1, 1), "00ff" * 8, 1)], "date date, account_id_hashed string, transactions_num long")
    activity = spark.createDataFrame([(dt.date(2024, 1, 1), "00ff" * 8)], "date date, user_id_hashed string")
    for df in (M.stage_transactions(logs), X.rolling_changes(activity)):
        before_shuffle = df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange hashpartitioning")[2]
        assert "unhex" in before_shuffle
    assert M.stage_transactions(logs).collect() == logs.collect()
