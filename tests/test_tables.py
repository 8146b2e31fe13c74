"""Declared source reads and table writes: descriptions, partitions, upserts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest
import worked as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspan.operators import date_dimension
from ledgerspan.plans import model as M
from ledgerspan.plans.warehouse import TABLES, Warehouse
from ledgerspan.session import new_run_dir
from ledgerspan.sources import ACCOUNT_TRANSACTIONS, read_source, read_table, select_declared, tables

DAY1, DAY2, DAY3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def test_declared_columns_are_selected_and_cast(spark, tmp_path):
    df = spark.createDataFrame(
        [(DAY1, "A", 2.5, "x"), (DAY2, "B", -1.5, "y")],
        "date date, account_id_hashed string, transactions_num double, extra string",
    )
    out = select_declared(df, ACCOUNT_TRANSACTIONS)
    assert out.columns == ["date", "account_id_hashed", "transactions_num"]
    assert out.schema["transactions_num"].dataType == T.LongType()
    assert sorted(r.transactions_num for r in out.collect()) == [-2, 3]


def test_missing_declared_column_fails(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(DAY1, "A")], "date date, account_id_hashed string").write.parquet(path)
    with pytest.raises(ValueError, match="transactions_num"):
        read_source(spark, path, ACCOUNT_TRANSACTIONS)


def test_loaded_at_window(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    early, late = W.ts("2024-01-01 08:00:00"), W.ts("2024-01-05 08:00:00")
    spark.createDataFrame(
        [(DAY1, "A", 1, early), (DAY1, "A", 5, late)],
        "date date, account_id_hashed string, transactions_num bigint, loaded_at timestamp",
    ).write.parquet(path)
    cut = W.ts("2024-01-03 00:00:00")
    assert [r.transactions_num for r in read_source(spark, path, ACCOUNT_TRANSACTIONS, loaded_before=cut).collect()] == [1]
    assert [r.transactions_num for r in read_source(spark, path, ACCOUNT_TRANSACTIONS, loaded_from=cut).collect()] == [5]


def test_described_table_roundtrip(spark):
    w = Warehouse(spark, new_run_dir(spark, "test_described"))
    dim = M.dim_account(M.status_history(*[M.stage_all(W.raw_logs(spark))[n]
                                           for n in ("stage_created", "stage_closed", "stage_reopened")]))
    # An earlier, different version is fully replaced.
    w.write("dim_account", dim.limit(1).union(dim.limit(1)), register=True)
    w.write("dim_account", dim, register=True)
    back = spark.table("ledgerspan.dim_account")
    assert back.columns == M.DIM_ACCOUNT_COLUMNS
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, dim.collect()))
    assert spark.catalog.getTable("ledgerspan.dim_account").description == M.DIM_ACCOUNT_DESCRIPTION
    comments = {c.name: c.description for c in spark.catalog.listColumns("ledgerspan.dim_account")}
    assert comments["account_sk"] == M.DIM_ACCOUNT_COMMENTS["account_sk"]
    stored = spark.read.parquet(w.path("dim_account")).schema
    assert stored["is_current"].metadata["comment"] == M.DIM_ACCOUNT_COMMENTS["is_current"]


def _counts(spark, rows):
    return spark.createDataFrame(rows, ACCOUNT_TRANSACTIONS)


def test_partitioned_roundtrip_keeps_null_dates(spark):
    w = Warehouse(spark, new_run_dir(spark, "test_partitions"))
    rows = [(DAY1, "A", 1), (DAY2, "A", 2), (None, "B", 3), (DAY2, None, 4)]
    back = w.write("stage_transactions", _counts(spark, rows))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    parts = sorted(p for p in os.listdir(w.path("stage_transactions")) if p.startswith("date="))
    assert parts == ["date=2024-01-01", "date=2024-01-02", "date=__HIVE_DEFAULT_PARTITION__"]


def test_upsert_replaces_keys_inserts_new_and_keeps_null_keys(spark):
    w = Warehouse(spark, new_run_dir(spark, "test_upsert"))
    w.write("stage_transactions", _counts(spark, [(DAY1, "A", 5), (DAY2, "A", 7), (DAY2, None, 1), (DAY3, "C", 9)]))
    d3_files = sorted(p.name for p in Path(w.path("stage_transactions"), "date=2024-01-03").iterdir())
    batch = _counts(spark, [(DAY1, "A", 2), (DAY2, "B", 3), (DAY2, None, 1)])
    out = w.upsert("stage_transactions", batch, ["date", "account_id_hashed"]).collect()
    assert sorted(map(tuple, out), key=str) == sorted(
        [(DAY1, "A", 2), (DAY2, "A", 7), (DAY2, "B", 3), (DAY2, None, 1), (DAY2, None, 1), (DAY3, "C", 9)], key=str
    )
    # Only partitions holding batch keys are rewritten.
    after = sorted(p.name for p in Path(w.path("stage_transactions"), "date=2024-01-03").iterdir())
    assert after == d3_files
    # Upserting the same keyed rows again changes nothing.
    again = w.upsert("stage_transactions", _counts(spark, [(DAY1, "A", 2), (DAY2, "B", 3)]), ["date", "account_id_hashed"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out), key=str)


def test_replace_empties_window_days(spark):
    w = Warehouse(spark, new_run_dir(spark, "test_replace"))
    rows = [(DAY1, "U1"), (DAY2, "U1"), (DAY3, "U1"), (DAY3, "U2")]
    w.write("open_users_daily", spark.createDataFrame(rows, TABLES["open_users_daily"].schema))
    batch = spark.createDataFrame([(DAY3, "U2")], TABLES["open_users_daily"].schema)
    out = w.replace_since("open_users_daily", batch, DAY2)
    assert sorted(map(tuple, out.collect())) == [(DAY1, "U1"), (DAY3, "U2")]
    rerun = w.replace_since("open_users_daily", batch, DAY2)
    assert sorted(map(tuple, rerun.collect())) == [(DAY1, "U1"), (DAY3, "U2")]
    assert read_table(spark, w.path("open_users_daily"), TABLES["open_users_daily"].schema).where(
        F.col("date_day") == DAY2
    ).count() == 0


@pytest.mark.parametrize("stopped_at", ["before", "after"])
def test_stopped_window_refresh_loses_nothing(spark, monkeypatch, stopped_at):
    """A refresh of days 2 and 3 stops half-way; the next one, from day 3 on, also finishes day 2."""
    w = Warehouse(spark, new_run_dir(spark, "stopped_window"))
    schema = TABLES["open_users_daily"].schema
    w.write("open_users_daily", spark.createDataFrame([(DAY1, "U1"), (DAY2, "U1"), (DAY3, "U1")], schema))
    write = tables.overwrite_partitions

    def stop(df, path, partition_by, cluster_by):
        if stopped_at == "after":
            write(df, path, partition_by, cluster_by)
        shutil.rmtree(f"{path}/date_day={DAY2}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            w.replace_since("open_users_daily", spark.createDataFrame([(DAY2, "U2"), (DAY3, "U2")], schema), DAY2)
    out = w.replace_since("open_users_daily", spark.createDataFrame([(DAY3, "U3")], schema), DAY3)
    assert sorted(map(tuple, out.collect())) == [(DAY1, "U1"), (DAY2, "U2"), (DAY3, "U3")]


def test_descriptions_cover_partition_columns_and_survive_merges(spark):
    w = Warehouse(spark, new_run_dir(spark, "descriptions"))
    w.write("stage_transactions", _counts(spark, [(DAY1, "A", 5)]))
    w.upsert("stage_transactions", _counts(spark, [(DAY1, "A", 6)]), ["date", "account_id_hashed"])
    assert w.stored_descriptions("stage_transactions") == M.DESCRIPTIONS["stage_transactions"]
    w.write("dim_date", date_dimension(spark, DAY1, DAY3))
    text, comments = w.stored_descriptions("dim_date")
    assert text and set(comments) == set(w.spark.read.parquet(w.path("dim_date")).columns) and all(comments.values())


def test_registering_leaves_other_tables_alone(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS team")
    spark.sql("DROP TABLE IF EXISTS team.dim_account")
    spark.range(3).write.saveAsTable("team.dim_account")
    dim = M.dim_account(M.status_history(*[M.stage_all(W.raw_logs(spark))[n]
                                           for n in ("stage_created", "stage_closed", "stage_reopened")]))
    Warehouse(spark, new_run_dir(spark, "own_database")).write("dim_account", dim, register=True)
    with pytest.raises(ValueError, match="team.dim_account"):
        Warehouse(spark, new_run_dir(spark, "clash"), database="team").write("dim_account", dim, register=True)
    assert spark.table("team.dim_account").count() == 3


@pytest.mark.parametrize("lost", [DAY1, DAY2])
def test_merge_stopped_while_replacing_partitions_loses_nothing(spark, monkeypatch, lost):
    """A merge is stopped after it deleted a stored day; the next merge brings every row back."""
    w = Warehouse(spark, new_run_dir(spark, "stopped_merge"))
    w.write("stage_transactions", _counts(spark, [(DAY1, "A", 5), (DAY2, "A", 7), (DAY3, "C", 9)]))

    def stop(df, path, partition_by, cluster_by):
        shutil.rmtree(f"{path}/date={lost}")
        raise RuntimeError("stopped")

    batch, keys = _counts(spark, [(DAY1, "B", 2), (DAY2, "B", 3)]), ["date", "account_id_hashed"]
    with monkeypatch.context() as patch:
        patch.setattr(tables, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            w.upsert("stage_transactions", batch, keys)
    out = w.upsert("stage_transactions", _counts(spark, [(DAY2, "B", 4)]), keys)
    assert sorted(map(tuple, out.collect())) == [
        (DAY1, "A", 5), (DAY1, "B", 2), (DAY2, "A", 7), (DAY2, "B", 4), (DAY3, "C", 9)
    ]


def test_small_table_is_written_by_many_tasks_and_a_hot_day_is_split(spark):
    w = Warehouse(spark, new_run_dir(spark, "spread"))
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, F.lit(DAY1)).otherwise(F.date_add(F.lit(DAY2), (F.col("id") % 40).cast("int"))).alias("date"),
        F.col("id").cast("string").alias("account_id_hashed"),
        F.col("id").alias("transactions_num"),
    )
    w.write("stage_transactions", rows)
    files = list(Path(w.path("stage_transactions")).glob("date=*/part-*.parquet"))
    assert len({f.name.split("-")[1] for f in files}) == 8
    assert len([f for f in files if f.parent.name == f"date={DAY1}"]) > 2
