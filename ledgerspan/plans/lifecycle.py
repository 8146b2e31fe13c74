"""Other views of the account lifecycle: what was known when, and what holds after repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.functions import period_key, utc_date
from ledgerspan.operators import first_per_key
from ledgerspan.plans import model as M
from ledgerspan.sources import stored
from ledgerspan.sources.schemas import LOADED_AT

LIFECYCLE_LOGS = ("account_created", "account_closed", "account_reopened")


def account_snapshots(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows of the account dimension with the runs of UTC days whose loads showed them.

    ``raw`` holds the three lifecycle logs with their load times.  An account's
    rows can change only on a day that brings it an event not seen before, so
    the dimension is rebuilt per account and such day, from the events known by
    then, and never per calendar day.  Re-sent rows bring no new day and cost
    nothing.  known_to is NULL while the row still holds.  NULL accounts have
    no rows, as in the dimension.
    """
    first_seen = {}
    for name in LIFECYCLE_LOGS:
        log = raw[name].where(F.col("account_id_hashed").isNotNull())
        values = [c for c in log.columns if c != LOADED_AT]
        first_seen[name] = stored(log.groupBy(*values).agg(utc_date(F.min(LOADED_AT)).alias("__seen")), f"first-{name}")
    days = reduce(DataFrame.unionByName, [df.select("account_id_hashed", F.col("__seen").alias("as_of")) for df in first_seen.values()])
    order = Window.partitionBy("account_id_hashed").orderBy("as_of")
    days = stored(
        days.distinct().select("*", F.row_number().over(order).alias("nth"), F.lead("as_of").over(order).alias("next")),
        "days-with-news",
    )

    def known(name: str) -> DataFrame:
        seen = first_seen[name].join(days.select("account_id_hashed", "as_of"), "account_id_hashed")
        return seen.where(F.col("__seen") <= F.col("as_of")).drop("__seen")

    within = ("as_of",)
    created = first_per_key(known("account_created"), ["account_id_hashed", "as_of", "created_ts"], ["user_id_hashed", "account_type"])
    history = M.status_history(created, known("account_closed"), known("account_reopened"), within)
    versions = M.dim_account(history, within).distinct().join(days, ["account_id_hashed", "as_of"])
    # Neighbouring days of one run have the same distance to the row's own count of days.
    own = Window.partitionBy(*M.DIM_ACCOUNT_COLUMNS).orderBy("nth")
    versions = versions.withColumn("run", F.col("nth") - F.row_number().over(own))
    return versions.groupBy(*M.DIM_ACCOUNT_COLUMNS, "run").agg(
        F.min("as_of").alias("known_from"),
        F.date_sub(F.max_by("next", "nth"), 1).alias("known_to"),
    ).drop("run")


def marked_alternation(history: DataFrame) -> DataFrame:
    """``history`` with ``turn``: whether the event starts or ends a period of the repaired dimension.

    The earliest creation of an account opens it.  From then on an event counts
    if it changes the state: a close while open, a reopening while closed.
    At one instant a close comes before a reopening, and a close at the very
    instant of the first creation ends nothing.  Of equal events the first
    counts.
    """
    account = Window.partitionBy("account_id_hashed")
    opened = F.min(F.when(F.col("account_status") == "created", F.col("event_ts"))).over(account)
    first = (F.col("account_status") == "created") & (F.col("event_ts") == F.col("__opened"))
    later = (F.col("account_status") != "created") & (F.col("event_ts") > F.col("__opened"))
    order = account.orderBy("event_ts", F.col("account_status") != "closed", "account_status")
    # Events that cannot count take no part in the order.
    placed = history.withColumn("__opened", opened).withColumn(
        "__state", F.when(F.col("account_id_hashed").isNotNull() & (first | later), F.col("account_status") != "closed")
    )
    before = F.last("__state", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    turn = F.col("__state").isNotNull() & (F.col("__state") != F.coalesce(before, F.lit(False)))
    return placed.withColumn("turn", F.coalesce(turn, F.lit(False))).drop("__opened", "__state")


def repaired_dimension(marked: DataFrame) -> DataFrame:
    """The account dimension made of the turns that :func:`marked_alternation` found; periods never overlap."""
    order = Window.partitionBy("account_id_hashed").orderBy("event_ts", F.col("account_status") != "closed")
    creation = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turns = marked.where("turn").select(
        "account_id_hashed",
        "account_status",
        F.first("user_id_hashed").over(creation).alias("user_id_hashed"),
        F.first("account_type").over(creation).alias("account_type"),
        F.col("event_ts").alias("valid_from_at"),
        F.lead("event_ts").over(order).alias("valid_to_at"),
    )
    return turns.where(F.col("account_status") != "closed").select(
        period_key("account_id_hashed", "valid_from_at").alias("account_sk"),
        "account_id_hashed",
        "user_id_hashed",
        "account_type",
        F.col("valid_to_at").isNull().alias("is_current"),
        utc_date("valid_from_at").alias("valid_from_date"),
        utc_date("valid_to_at").alias("valid_to_date"),
        "valid_from_at",
        "valid_to_at",
    )


def load_history(raw: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Per log and load day: rows landed, and how many keys were new, restated or sent again.

    ``raw`` holds the logs with their load times and ``keys`` the columns that
    identify an event of each.  A known key is restated when it brings values no
    earlier day loaded, else it was sent again.  Days without rows, from the
    first to the last of all logs, are listed with zeros.
    """
    parts = []
    for name, log in raw.items():
        values = [c for c in log.columns if c != LOADED_AT]
        loads = log.groupBy(*values, utc_date(LOADED_AT).alias("load_date")).agg(F.count(F.lit(1)).alias("rows"))
        first_value = F.min("load_date").over(Window.partitionBy(*values))
        first_key = F.min("load_date").over(Window.partitionBy(*keys[name]))
        loads = loads.select("*", first_value.alias("__value"), first_key.alias("__key"))
        per_key = loads.groupBy(*keys[name], F.col("load_date").alias("__day")).agg(
            F.sum("rows").alias("rows"),
            (F.first("__key") == F.first("load_date")).alias("new"),
            F.max(F.col("__value") == F.col("load_date")).alias("changed"),
        )
        parts.append(
            per_key.groupBy(F.lit(name).alias("relation"), F.col("__day").alias("load_date")).agg(
                F.sum("rows").alias("row_count"),
                F.count_if("new").alias("new_keys"),
                F.count_if(~F.col("new") & F.col("changed")).alias("restated_keys"),
                F.count_if(~F.col("new") & ~F.col("changed")).alias("resent_keys"),
            )
        )
    landed = stored(reduce(DataFrame.unionByName, parts), "load-history")
    span = landed.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi")).where("lo is not null")
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("load_date"))
    names = F.explode(F.array(*map(F.lit, raw)))
    return (
        days.select(names.alias("relation"), "load_date")
        .join(landed, ["relation", "load_date"], "left")
        .fillna(0, ["row_count", "new_keys", "restated_keys", "resent_keys"])
    )
