"""Daily transaction counts with the surrogate key of their account period, for star-schema reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.operators.periods import within_period
from ledgerspan.plans import model as M
from ledgerspan.plans.warehouse import Warehouse
from ledgerspan.sources import stored

TABLE = "fact_account_transactions"
#: Groups of accounts, by hash, that stored counts are first narrowed down to; few enough to send to every task.
SLOTS = 1 << 18


def with_period_key(counts: DataFrame, dim: DataFrame) -> DataFrame:
    """``counts`` (one row per date and account) with ``account_sk`` of the period that covers the date.

    Of several periods the one that started last counts.  No row is lost: the
    key is NULL where no period covers the date, or date or account is NULL.
    The periods of an account are gathered first, so each count meets them in
    one row and is not grouped again.
    """
    period = F.struct("valid_from_at", "account_sk", "valid_from_date", "valid_to_date")
    periods = (
        dim.where(F.col("account_id_hashed").isNotNull())
        .groupBy("account_id_hashed")
        .agg(F.collect_set(period).alias("__periods"))
    )
    covering = F.filter("__periods", lambda p: within_period(F.col("date"), p["valid_from_date"], p["valid_to_date"]))
    return counts.join(periods, "account_id_hashed", "left").select(
        "date", "account_id_hashed", F.array_max(covering)["account_sk"].alias("account_sk"), "transactions_num"
    )


def near(counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """``counts`` without most rows of accounts other than ``accounts``, found without moving any."""
    slot = F.pmod(F.xxhash64("account_id_hashed"), F.lit(SLOTS)).alias("__slot")
    wanted = F.broadcast(accounts.select(slot).distinct())
    return counts.select("*", slot).join(wanted, "__slot", "left_semi").drop("__slot")


def refresh(warehouse: Warehouse, landed: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Bring the stored table up to date with the raw logs' rows that ``landed`` since, and return it.

    ``dim`` is the dimension from all rows.  Only accounts with lifecycle events
    among the landed rows can have other periods than before, so only their
    stored rows are looked up (by groups of accounts first, which drops most
    other rows where they are read), and of those only rows whose key changes bring
    their day to be rewritten.  Landing the same rows again changes nothing.
    """
    lifecycle = [landed[name].select("account_id_hashed") for name in ("account_created", "account_closed", "account_reopened")]
    news = reduce(DataFrame.unionByName, lifecycle).distinct()
    affected = stored(near(warehouse.read(TABLE), news).join(news, "account_id_hashed", "left_semi"), "counts-of-changed-accounts")
    columns = ["date", "account_id_hashed", "account_sk", "transactions_num"]
    moved = with_period_key(affected.drop("account_sk"), dim).select(*columns).subtract(affected.select(*columns))
    counts = M.stage_transactions(landed["account_transactions"]).withColumn("account_sk", F.lit(None).cast("string"))
    return warehouse.fold_in(TABLE, counts.unionByName(moved), lambda rows: with_period_key(M.stage_transactions(rows), dim))
