"""Reading raw sources with their declared columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspan.sources.schemas import LOADED_AT, SOURCES

_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _typed(df: DataFrame, field: T.StructField) -> Column:
    """Cast one declared column.

    A fractional value bound for an integer column is rounded half away from
    zero first, as a warehouse cast to INT64 does; a plain cast would truncate.
    Malformed text still fails the cast under ANSI mode.
    """
    col = F.col(field.name)
    source_type = df.schema[field.name].dataType
    if source_type == field.dataType:
        return col
    if isinstance(field.dataType, _INTEGRAL) and isinstance(source_type, _FRACTIONAL):
        col = F.round(col)
    return col.cast(field.dataType).alias(field.name)


def select_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep only the declared columns, in declared order and types.

    Fails when a declared column is missing; columns that are not declared are
    dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks declared column(s): {', '.join(missing)}")
    return df.select(*[_typed(df, f) for f in schema.fields])


def read_source(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    *,
    loaded_before: dt.datetime | None = None,
    loaded_from: dt.datetime | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a raw log with its declared columns.

    ``loaded_before`` / ``loaded_from`` keep only rows whose ``loaded_at`` is
    before / at-or-after the given instant, which replays what had landed at a
    given moment.  The filter is on a stored column, so it reaches the Parquet
    scan as a pushed filter, and only the declared columns are read.
    """
    df = spark.read.format(fmt).load(location)
    if loaded_before is not None or loaded_from is not None:
        if LOADED_AT not in df.columns:
            raise ValueError(f"source at {location} has no {LOADED_AT} column")
        if loaded_before is not None:
            df = df.where(F.col(LOADED_AT) < F.lit(loaded_before).cast("timestamp"))
        if loaded_from is not None:
            df = df.where(F.col(LOADED_AT) >= F.lit(loaded_from).cast("timestamp"))
    return select_declared(df, schema)


def source_path(source_dir: str, name: str) -> str:
    """Location of a named log inside a folder holding one Parquet file per log."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_sources(
    spark: SparkSession,
    source_dir: str,
    *,
    loaded_before: dt.datetime | None = None,
    loaded_from: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """All four raw logs of a folder, keyed by source name."""
    return {
        name: read_source(
            spark,
            source_path(source_dir, name),
            schema,
            loaded_before=loaded_before,
            loaded_from=loaded_from,
        )
        for name, schema in SOURCES.items()
    }
