"""Chance that a user with an open account is active in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.operators.periods import within_period
from ledgerspan.sources import stored

HORIZON = 30
#: Active days are counted over so many days back; the last is also how far back activity matters.
WINDOWS = (7, 30, 90, 365)
#: The model learns from this many earlier days, ``HORIZON`` days apart, whose outcome is known.
LESSONS = 6


def user_histories(activity: DataFrame, dim: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each user with an open account on one of ``days``, with the activity up to that day and after it.

    Columns: user_id_hashed, day, active_n (active days of the last n), quiet
    (days since the last active one) and label (1 if active within ``HORIZON``
    days after).  Features are logarithms, as the first active days tell most.
    """
    each_day = F.explode(F.array(*[F.lit(day) for day in days])).alias("day")
    users = dim.select("user_id_hashed", "valid_from_date", "valid_to_date", each_day)
    users = users.where(within_period(F.col("day"), F.col("valid_from_date"), F.col("valid_to_date")))
    users = users.select("user_id_hashed", "day").distinct()
    ago = F.col("ago")
    seen = (
        activity.where(F.col("date").between(min(days) - dt.timedelta(days=WINDOWS[-1]), max(days) + dt.timedelta(days=HORIZON)))
        .select("user_id_hashed", "date", each_day)
        .withColumn("ago", F.datediff("day", "date"))
        .where(ago.between(-HORIZON, WINDOWS[-1] - 1))
        .groupBy("user_id_hashed", "day")
        .agg(
            *[F.count_if(ago.between(0, n - 1)).alias(f"active_{n}") for n in WINDOWS],
            F.min(F.when(ago >= 0, ago)).alias("quiet"),
            F.max((ago < 0).cast("int")).alias("label"),
        )
    )
    known = users.join(seen, ["user_id_hashed", "day"], "left")
    counts = [F.log1p(F.coalesce(F.col(f"active_{n}"), F.lit(0))).alias(f"active_{n}") for n in WINDOWS]
    quiet = F.log1p(F.coalesce("quiet", F.lit(WINDOWS[-1]))).alias("quiet")
    return known.select("user_id_hashed", "day", *counts, quiet, F.coalesce("label", F.lit(0)).alias("label"))


def activity_chances(activity: DataFrame, dim: DataFrame, day: dt.date) -> DataFrame:
    """(user_id_hashed, activity_chance) for every user with an open account on ``day``.

    A logistic regression learns from the ``LESSONS`` periods before ``day``;
    activity after ``day`` is never looked at.  Without any user to learn from,
    every chance is 0.5.
    """
    activity = activity.where(F.col("date") <= F.lit(day))
    days = [day - dt.timedelta(days=HORIZON * n) for n in range(LESSONS + 1)]
    inputs = [*[f"active_{n}" for n in WINDOWS], "quiet"]
    histories = stored(user_histories(activity, dim, days), "user-histories")
    histories = VectorAssembler(inputCols=inputs, outputCol="features").transform(histories)
    lessons, asked = histories.where(F.col("day") < F.lit(day)), histories.where(F.col("day") == F.lit(day))
    if lessons.isEmpty():
        return asked.select("user_id_hashed", F.lit(0.5).alias("activity_chance"))
    scored = LogisticRegression(regParam=1e-3).fit(lessons).transform(asked)
    return scored.select("user_id_hashed", vector_to_array("probability")[1].alias("activity_chance"))
