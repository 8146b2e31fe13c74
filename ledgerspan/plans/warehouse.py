"""Where the model's tables live, and how each one is laid out.

A ``Warehouse`` is a folder holding one sub-folder per table.  Each table has
a fixed schema and layout:

* staged logs, timeline, dimension, calendar, quarantine: rewritten in full;
* ``stage_transactions`` and ``user_activity_daily``: partitioned by day and
  sorted by account or user inside each file;
* ``open_users_daily``: partitioned by day, merged in place by refreshes;
* ``user_metrics_daily``: one row per day, partitioned by month so a refresh
  rewrites only the months it touches while files stay few.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspan.plans import model as M
from ledgerspan.sources import (
    described_schema,
    drop_pending,
    fold_in,
    overwrite_partitions,
    read_table,
    replace_partitions,
    stored_descriptions,
    upsert,
    write_table,
)


def _schema(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    description: str | None = None
    comments: dict[str, str] = field(default_factory=dict)
    derived: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        """The columns as stored, with their descriptions, which every write keeps."""
        return described_schema(_schema(self.ddl), self.comments, self.description, self.partition_by)

    @property
    def columns(self) -> list[str]:
        return [f for f in self.schema.fieldNames() if f not in self.derived]


FACT_DDL = (
    "date_day date, daily_active_users bigint, seven_day_active_users bigint, "
    "users_with_open_account bigint, seven_day_active_rate double, date_month date"
)

DIM_ACCOUNT_DDL = (
    "account_sk string, account_id_hashed string, user_id_hashed string, account_type string, is_current boolean, "
    "valid_from_date date, valid_to_date date, valid_from_at timestamp, valid_to_at timestamp"
)
TIMELINE_DDL = (
    "account_id_hashed string, event_ts timestamp, account_status string, user_id_hashed string, account_type string"
)

TABLES = {
    spec.name: spec
    for spec in [
        TableSpec("stage_created", "account_id_hashed string, user_id_hashed string, account_type string, "
                                   "created_ts timestamp"),
        TableSpec("stage_closed", "account_id_hashed string, closed_ts timestamp"),
        TableSpec("stage_reopened", "account_id_hashed string, reopened_ts timestamp"),
        TableSpec("stage_transactions", "date date, account_id_hashed string, transactions_num bigint",
                  partition_by=("date",), cluster_by=("account_id_hashed",)),
        TableSpec("status_history", TIMELINE_DDL,
                  description=M.STATUS_HISTORY_DESCRIPTION, comments=M.STATUS_HISTORY_COMMENTS),
        TableSpec("dim_account", DIM_ACCOUNT_DDL,
                  description=M.DIM_ACCOUNT_DESCRIPTION, comments=M.DIM_ACCOUNT_COMMENTS),
        TableSpec("fact_account_transactions",
                  "date date, account_id_hashed string, account_sk string, transactions_num bigint",
                  partition_by=("date",), cluster_by=("account_id_hashed",)),
        TableSpec("user_activity_daily", "date date, user_id_hashed string",
                  partition_by=("date",), cluster_by=("user_id_hashed",)),
        TableSpec("open_users_daily", "date_day date, user_id_hashed string",
                  partition_by=("date_day",), cluster_by=("user_id_hashed",)),
        TableSpec("user_metrics_daily", FACT_DDL, partition_by=("date_month",), cluster_by=("date_day",),
                  derived={"date_month": "trunc(date_day, 'month')"}),
        TableSpec("dim_account_snapshots", f"{DIM_ACCOUNT_DDL}, known_from date, known_to date"),
        TableSpec("dim_account_repaired", DIM_ACCOUNT_DDL),
        TableSpec("lifecycle_quarantine", TIMELINE_DDL),
        TableSpec("dim_user", "user_id_hashed string, valid_from_date date, valid_to_date date, "
                              "is_current boolean, accounts bigint"),
        TableSpec("check_history", "run_date date, relation string, check_name string, column_name string, "
                                   "failures bigint", partition_by=("run_date",)),
        TableSpec("transactions_quarantine", "date date, account_id_hashed string, transactions_num bigint, "
                                             "reason string"),
    ]
}


def _described(spec: TableSpec) -> TableSpec:
    description, comments = M.DESCRIPTIONS.get(spec.name, (spec.description, spec.comments))
    return replace(spec, description=description, comments=comments)


TABLES = {name: _described(spec) for name, spec in TABLES.items()}


class Warehouse:
    """The model's tables under one root folder; ``database`` is where registered ones appear in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str = "ledgerspan"):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def staging(self, name: str) -> str:
        """Where rewritten partitions of ``name`` are staged."""
        return f"{self.root}/_staging/{name}"

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        spec = TABLES.get(name)
        if spec is None:
            return df
        for column, expr in spec.derived.items():
            df = df.withColumn(column, F.expr(expr))
        for field in spec.schema:
            df = df.withMetadata(field.name, field.metadata)
        return df.select(*spec.schema.fieldNames())

    def write(
        self, name: str, df: DataFrame, *, register: bool = False, in_place: bool = False, plain: bool = False
    ) -> DataFrame:
        """Rewrite table ``name`` in full with ``df``, then return it read back.

        ``in_place``: each partition of ``df`` holds the days it is to write.
        ``plain``: without day folders, for a table that is only ever rewritten and read in full.
        """
        spec = TABLES.get(name)
        if plain:
            spec = replace(spec, partition_by=(), cluster_by=())
        drop_pending(self.spark, self.staging(name))
        write_table(
            self._stored(name, df),
            self.path(name),
            partition_by=spec.partition_by if spec else (),
            cluster_by=spec.cluster_by if spec else (),
            comments=spec.comments if spec else M.DESCRIPTIONS.get(name, (None, None))[1],
            description=spec.description if spec else M.DESCRIPTIONS.get(name, (None, None))[0],
            name=f"{self.database}.{name}" if register else None,
            in_place=in_place,
        )
        return self.read(name) if spec else self.spark.read.parquet(self.path(name))

    def add_run(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of one run to ``name``; rows of other runs stay, a repeated run replaces its own."""
        spec = TABLES[name]
        overwrite_partitions(self._stored(name, df), self.path(name), spec.partition_by[0], spec.cluster_by)
        return self.read(name)

    def stored_descriptions(self, name: str) -> tuple[str, dict[str, str]]:
        """The description of table ``name`` and those of its columns, as stored with its files."""
        return stored_descriptions(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        spec = TABLES[name]
        return read_table(self.spark, self.path(name), spec.schema).select(*spec.columns)

    def upsert(self, name: str, batch: DataFrame, keys: list[str]) -> DataFrame:
        """Merge ``batch`` into table ``name`` by ``keys``; nothing is deleted."""
        spec = TABLES[name]
        upsert(
            self.spark,
            self.path(name),
            self._stored(name, batch),
            keys,
            partition_by=spec.partition_by[0],
            schema=spec.schema,
            staging=self.staging(name),
            cluster_by=spec.cluster_by,
        )
        return self.read(name)

    def fold_in(self, name: str, batch: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Add ``batch`` to table ``name``; ``fold`` reduces the rows of each partition it touches."""
        spec = TABLES[name]
        fold_in(
            self.spark,
            self.path(name),
            self._stored(name, batch),
            fold,
            partition_by=spec.partition_by[0],
            schema=spec.schema,
            staging=self.staging(name),
            cluster_by=spec.cluster_by,
        )
        return self.read(name)

    def replace_since(self, name: str, batch: DataFrame, since) -> DataFrame:
        """Replace every partition of ``name`` from ``since`` on with ``batch``."""
        spec = TABLES[name]
        replace_partitions(
            self.spark,
            self.path(name),
            self._stored(name, batch),
            partition_by=spec.partition_by[0],
            since=since,
            schema=spec.schema,
            staging=self.staging(name),
            cluster_by=spec.cluster_by,
        )
        return self.read(name)
