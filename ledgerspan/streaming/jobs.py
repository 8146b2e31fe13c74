"""Structured Streaming versions of staging and live counts.

The raw logs are append-only folders of Parquet files; each new file is a
load.  Every job here reads them with ``readStream`` and merges each micro-batch
by key into stored tables: the staged logs, the state of each account, the
counts of each day.  The merges keep a largest, smallest or distinct value, so
a micro-batch replayed after a failure changes nothing, and reading a result
costs one scan of a table that holds each key once.

Each job takes an optional ``root`` folder for its checkpoints and tables;
running it again with the same ``root`` resumes after the last committed batch
and reads only the files that landed since.  Without one, a fresh folder under
the storage root is used.

``trigger(availableNow=True)`` processes what has landed and stops, which is
how a scheduled job consumes a day's loads; a long-running job would use a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspan.functions import utc_date
from ledgerspan.plans import model as M
from ledgerspan.session import new_run_dir, prepare_session
from ledgerspan.sources import exists, fold_in, is_complete, read_source, read_table, source_path, stored, upsert
from ledgerspan.sources.schemas import SOURCES, with_loaded_at

#: Files of one micro-batch at most.  A backlog is worked off in few large merges.
FILES_PER_BATCH = 1000


def _exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``, file or folder.

    The file stream source treats a plain path as a folder; a log stored as a
    single file is read through a pattern that matches only its name.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_log_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """A raw log as a stream of its declared columns."""
    schema = with_loaded_at(SOURCES[name])
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(_exact_glob(source_path(source_dir, name)))
    )
    return stream.select(*SOURCES[name].fieldNames())


class LiveTable:
    """A stored table that micro-batches are merged into by key.

    ``part`` is the column that says which part of the table a row lives in; it
    is a function of the key, and only parts that a batch touches are rewritten.
    ``in_place``: ``fold`` groups by ``part`` too, so it can run in the tasks that
    write the parts.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str, part: str,
                 fold: Callable[[DataFrame], DataFrame], in_place: bool = False):
        self.spark = spark
        self.path = f"{root}/{name}"
        self.staging = f"{root}/_staging/{name}"
        self.checkpoint = f"{root}/_checkpoints/{name}"
        self.schema = T._parse_datatype_string(schema)
        self.part = part
        self.fold = fold
        self.in_place = in_place

    def merge(self, batch: DataFrame) -> list:
        """Fold ``batch`` into the table; returns the parts it touched."""
        return fold_in(self.spark, self.path, batch, self.fold, partition_by=self.part, schema=self.schema,
                       staging=self.staging, in_place=self.in_place)

    def read(self) -> DataFrame:
        """The table as it stands; empty before its first batch."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return read_table(self.spark, self.path, self.schema)

    def follow(self, stream: DataFrame, on_batch: Callable[[DataFrame], object] | None = None) -> DataFrame:
        """Merge everything of ``stream`` that has landed since the last run, and read the table."""
        handle = on_batch or self.merge
        query = (
            stream.writeStream.foreachBatch(lambda batch, _: handle(batch) and None)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.read()


def _month(ts: str) -> F.Column:
    return F.trunc(utc_date(ts), "month").alias("month")


# -- staging -------------------------------------------------------------------------


def _staged_log(spark: SparkSession, source_dir: str, root: str, log: str, table: str, time: str,
                stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A lifecycle log staged continuously, in parts by month of the event."""
    names = SOURCES[log].fieldNames()
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCES[log].fields)

    def fold(rows: DataFrame) -> DataFrame:
        return stage(rows.select(*names)).withColumn("month", _month(time))

    live = LiveTable(spark, root, table, f"{columns}, month date", "month", fold)
    return live.follow(read_log_stream(spark, source_dir, log).withColumn("month", _month(time))).drop("month")


def stream_stage_lifecycle(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Keep the three staged lifecycle tables current; return the timeline they give.

    Creations keep, per (account, time), the smallest owner and type however
    the conflicting rows arrive; repeats and re-sends in later batches are
    absorbed.
    """
    prepare_session(spark)
    root = root or new_run_dir(spark, "stream_stage_lifecycle")
    created = _staged_log(spark, source_dir, root, "account_created", "stage_created", "created_ts", M.stage_created)
    closed = _staged_log(spark, source_dir, root, "account_closed", "stage_closed", "closed_ts", M.stage_closed)
    reopened = _staged_log(spark, source_dir, root, "account_reopened", "stage_reopened", "reopened_ts",
                           M.stage_reopened)
    return M.status_history(created, closed, reopened)


def _staged_transactions(spark: SparkSession, root: str) -> LiveTable:
    """Staged counts by day, keeping the largest count per (date, account)."""
    schema = "date date, account_id_hashed string, transactions_num bigint"
    return LiveTable(spark, root, "stage_transactions", schema, "date", M.stage_transactions, in_place=True)


def stream_stage_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Keep the staged daily counts current."""
    prepare_session(spark)
    root = root or new_run_dir(spark, "stream_stage_transactions")
    return _staged_transactions(spark, root).follow(read_log_stream(spark, source_dir, "account_transactions"))


# -- live state and counts ---------------------------------------------------------------


def _lifecycle_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three lifecycle logs as one stream of (account, event_ts, account_status)."""
    times = {"created": "created_ts", "closed": "closed_ts", "reopened": "reopened_ts"}
    return reduce(
        DataFrame.unionByName,
        [
            read_log_stream(spark, source_dir, f"account_{status}").select(
                "account_id_hashed", F.col(time).alias("event_ts"), F.lit(status).alias("account_status")
            )
            for status, time in times.items()
        ],
    )


#: Parts of the table of account states.
_STATE_PARTS = 64
_STATE = ("has_creation boolean, latest_start timestamp, null_start boolean, latest_close timestamp, "
          "last_event_ts timestamp")


def stream_account_state(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Each account's open state, kept by account.

    A period's end is the first close strictly after its start, so an account
    has an open period exactly when its latest start is not before its latest
    close (or it has a start without a time).  The state per account is
    therefore five largest values, whatever order the events arrive in.
    Only accounts with a creation are reported, as in the dimension.
    """
    prepare_session(spark)
    root = root or new_run_dir(spark, "stream_account_state")
    values = T._parse_datatype_string(_STATE).fieldNames()

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("account_id_hashed", "part").agg(*[F.max(v).alias(v) for v in values])

    live = LiveTable(spark, root, "account_state", f"account_id_hashed string, part int, {_STATE}", "part", fold)
    status = F.col("account_status")
    is_start = status.isin(list(M.START_STATUSES))
    events = _lifecycle_events(spark, source_dir).where(F.col("account_id_hashed").isNotNull())
    states = live.follow(
        events.select(
            "account_id_hashed",
            F.pmod(F.xxhash64("account_id_hashed"), F.lit(_STATE_PARTS)).cast("int").alias("part"),
            (status == "created").alias("has_creation"),
            F.when(is_start, F.col("event_ts")).alias("latest_start"),
            (is_start & F.col("event_ts").isNull()).alias("null_start"),
            F.when(status.isin(list(M.END_STATUSES)), F.col("event_ts")).alias("latest_close"),
            F.col("event_ts").alias("last_event_ts"),
        )
    )
    open_latest = F.col("latest_start").isNotNull() & (
        F.col("latest_close").isNull() | (F.col("latest_start") >= F.col("latest_close"))
    )
    return states.where("has_creation").select(
        "account_id_hashed",
        (open_latest | F.col("null_start")).alias("is_open"),
        F.when(open_latest, F.col("latest_start")).alias("open_since"),
        "last_event_ts",
    )


def stream_lifecycle_events_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Creations, closes and reopenings per UTC day, each staged event counted once.

    Distinct (account, time, status) rows are stored by month, so repeats and
    re-sends arriving in later batches add nothing; late events count in their
    own day.
    """
    prepare_session(spark)
    root = root or new_run_dir(spark, "stream_lifecycle_events_daily")
    schema = "account_id_hashed string, event_ts timestamp, account_status string, month date"
    live = LiveTable(spark, root, "lifecycle_events", schema, "month", DataFrame.distinct)
    events = live.follow(_lifecycle_events(spark, source_dir).withColumn("month", _month("event_ts")))
    return (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"), "account_status")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def stream_daily_active_users(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Exact daily active users kept current as counts land.

    Each micro-batch is staged by (date, account), and the days it touches are
    counted anew from the staged counts and the account dimension, which is
    built once per run from the complete lifecycle logs.  When a run finds that
    accounts have other periods than at the last run, it first recounts the
    days on which those accounts have counts, so activity that landed before
    its account did is not lost.
    """
    prepare_session(spark)
    root = root or new_run_dir(spark, "stream_daily_active_users")
    logs = {
        name: read_source(spark, source_path(source_dir, name), SOURCES[name])
        for name in ("account_created", "account_closed", "account_reopened")
    }
    dim = stored(
        M.dim_account(
            M.status_history(
                M.stage_created(logs["account_created"]),
                M.stage_closed(logs["account_closed"]),
                M.stage_reopened(logs["account_reopened"]),
            )
        ),
        "periods",
    )
    staged = _staged_transactions(spark, root)
    schema = "date date, daily_active_users bigint, month date"
    daily = LiveTable(spark, root, "daily_active_users", schema, "month", DataFrame.distinct)

    def recount(days: DataFrame) -> None:
        """Count the given days (date) and store them; a day without activity gets 0."""
        days = days.where(F.col("date").isNotNull()).distinct()
        dated = staged.read().join(days, "date", "left_semi")
        active = M.user_activity_daily(dated, dim).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
        counts = days.join(active, "date", "left").select(
            "date", F.coalesce("n", F.lit(0)).cast("long").alias("daily_active_users"),
            F.trunc("date", "month").alias("month"),
        )
        if not exists(spark, daily.path):
            daily.merge(counts)
        else:
            upsert(spark, daily.path, counts, ["date"], partition_by="month", schema=daily.schema,
                   staging=daily.staging)

    def land(batch: DataFrame) -> None:
        days = [(day,) for day in staged.merge(batch)]
        if days:
            recount(spark.createDataFrame(days, "date date"))

    last = f"{root}/periods"
    known = ["account_id_hashed", "user_id_hashed", "valid_from_date", "valid_to_date"]
    waiting = staged.read()
    if is_complete(spark, last):
        before, now = spark.read.parquet(last).select(*known), dim.select(*known)
        changed = before.exceptAll(now).unionByName(now.exceptAll(before)).select("account_id_hashed")
        waiting = waiting.join(changed, "account_id_hashed", "left_semi")
    if exists(spark, staged.path):
        recount(waiting.select("date"))
    staged.follow(read_log_stream(spark, source_dir, "account_transactions"), land)
    dim.write.mode("overwrite").parquet(last)
    return daily.read().where("daily_active_users > 0").drop("month")
