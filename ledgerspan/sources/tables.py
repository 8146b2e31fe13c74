"""Writing and reading the model's tables on shared storage.

Tables are Parquet folders.  Three layouts are used:

* plain tables, rewritten in full (``write_table``), optionally registered in
  the session catalog with a table description and column descriptions;
* tables partitioned by a day (``write_table(..., partition_by=...)``), laid
  out so a refresh rewrites only the days it touches and readers prune by day;
* keyed tables refreshed in place (``upsert`` and ``replace_partitions``).

Every rewrite of existing partitions first stages the new rows in a folder of
its own and only then replaces the target's partitions from that copy, so a
write never reads the files it is replacing.  A copy is marked once the target
holds it.  A refresh stopped part-way leaves a complete copy without that mark,
and the next refresh puts it in place before it reads the target.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspan.session import new_run_dir

#: How tables are stored.  Hashed ids are hex text, which zstd halves and the default codec leaves as it is;
#: the second version of the format leaves out what sorted ids have in common with the one before.
STORED_AS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1", "parquet.writer.version": "PARQUET_2_0"}

CREATED_BY = "created_by"
_OWNER = "ledgerspan"
_APPLIED = "_APPLIED"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared storage and read it back.

    Cuts the lineage: what follows reads files, so a lost executor costs a
    re-read and never a repetition of the work that made them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.options(**STORED_AS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Field metadata that holds the descriptions of the whole table and of all its columns.
TABLE_COMMENT, COLUMN_COMMENTS = "table_comment", "column_comments"


def described_schema(
    schema: T.StructType, comments: dict[str, str] | None, description: str | None = None, partition_by: Sequence[str] = ()
) -> T.StructType:
    """``schema`` with column descriptions, and that of the table, as field metadata.

    Spark keeps field metadata in the Parquet footer, so the descriptions
    travel with the files.  Partition columns are folder names and not in any
    file, so the first other column holds the descriptions of all.
    """
    if not comments:
        return schema
    unknown = sorted(set(comments) - set(schema.names))
    if unknown:
        raise ValueError(f"descriptions for unknown column(s): {', '.join(unknown)}")
    keeper = next((n for n in schema.names if n not in partition_by), None)
    fields = []
    for field in schema:
        metadata = {**field.metadata, "comment": comments[field.name]} if field.name in comments else dict(field.metadata)
        if field.name == keeper:
            metadata |= {TABLE_COMMENT: description or "", COLUMN_COMMENTS: comments}
        fields.append(T.StructField(field.name, field.dataType, field.nullable, metadata))
    return T.StructType(fields)


def describe(
    df: DataFrame, comments: dict[str, str] | None, description: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Attach descriptions to ``df``, as :func:`described_schema` does."""
    for field in described_schema(df.schema, comments, description, partition_by):
        if field.metadata:
            df = df.withMetadata(field.name, field.metadata)
    return df


def stored_descriptions(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """The description of the table at ``path`` and those of its columns, as stored with its files."""
    for field in spark.read.parquet(path).schema:
        if COLUMN_COMMENTS in field.metadata:
            return field.metadata[TABLE_COMMENT], field.metadata[COLUMN_COMMENTS]
    return "", {}


def deal_by_day(df: DataFrame, *columns: str) -> DataFrame:
    """The distinct rows of ``df`` (all its ``columns``, the day first), each day in the tasks that are to write it.

    As ``write_table`` does for other rows, days are dealt in hashed order and a
    day with far more rows than the others is split.  Repeated rows meet in one
    task, so they are dropped there without moving anything again.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select(F.hash(columns[0]).alias("__place"), *columns).repartitionByRange(tasks, "__place", *columns)
    return dealt.distinct().select(*columns)


def _layout(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str], in_place: bool = False) -> DataFrame:
    """Group rows of one partition into few, sorted files, written by all tasks.

    Ranges over the partition and cluster keys hold equally many rows each, so
    a small table still spreads over all tasks and a day that holds far more
    rows than the others is split.  Each folder costs the same whatever it
    holds, so days are dealt in hashed order: every task gets quiet and busy
    ones.  Sorting by the cluster key inside each file gives row-group
    statistics that prune lookups by that key.  Rows that are ``in_place``
    already are only sorted.
    """
    if partition_by and not in_place:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(tasks, F.hash(*partition_by), *partition_by, *cluster_by)
    if partition_by or cluster_by:
        df = df.sortWithinPartitions(*partition_by, *cluster_by)
    return df


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    comments: dict[str, str] | None = None,
    description: str | None = None,
    name: str | None = None,
    in_place: bool = False,
) -> None:
    """Write ``df`` as a table at ``path``, replacing its earlier contents.

    With ``name``, the table is also registered in the session catalog as an
    external Parquet table over ``path``, carrying ``description`` as its
    table comment and ``comments`` as column comments.  With ``in_place``, each
    partition of ``df`` is written by one task as it is, sorted.
    """
    spark = df.sparkSession
    df = describe(df, comments, description, partition_by)
    (
        _layout(df, partition_by, cluster_by, in_place)
        .write.mode("overwrite")
        .options(**STORED_AS)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    if name is not None:
        register_table(spark, name, path, df.schema, description=description, partition_by=partition_by)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    *,
    description: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Point catalog table ``name`` (``database.table``) at the Parquet folder ``path``.

    The database is created when missing.  A table of that name is replaced only
    if this library registered it; anyone else's stays, and registering fails.
    """
    database, _, _ = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        properties = {row[0]: row[1] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if properties.get(CREATED_BY) != _OWNER:
            raise ValueError(f"table {name} exists and was not registered by {_OWNER}; choose another database")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(
        name,
        path=path,
        source="parquet",
        schema=schema,
        description=description,
    )
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{CREATED_BY}' = '{_OWNER}')")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by this module, with its columns in ``schema`` order.

    Partition columns are found by name; a partition value written for NULL
    reads back as NULL.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column: one per day, so a bounded list."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _in_partitions(column: str, values: Iterable) -> F.Column:
    values = list(values)
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if len(present) != len(values):
        cond = cond | F.col(column).isNull()
    return cond


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str], in_place: bool = False
) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for, and leave the others."""
    (
        _layout(df, [partition_by], cluster_by, in_place)
        .write.mode("overwrite")
        .options(**STORED_AS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def _file_system(spark: SparkSession, path: str):
    """Hadoop's view of ``path``: its file system and its path class."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def _mark_applied(spark: SparkSession, copy: str) -> None:
    files, to_path = _file_system(spark, copy)
    files.create(to_path(f"{copy}/{_APPLIED}"), True).close()


def pending_copies(spark: SparkSession, staging: str) -> list[str]:
    """Complete staged copies in the folder ``staging`` that no table holds yet, oldest first."""
    files, to_path = _file_system(spark, staging)
    if not files.exists(to_path(staging)):
        return []
    copies = sorted(status.getPath().toString() for status in files.listStatus(to_path(staging)))
    return [
        c for c in copies if files.exists(to_path(f"{c}/_SUCCESS")) and not files.exists(to_path(f"{c}/{_APPLIED}"))
    ]


def drop_pending(spark: SparkSession, staging: str) -> None:
    """Give up staged copies, for a table that is about to be rewritten in full."""
    for copy in pending_copies(spark, staging):
        _mark_applied(spark, copy)


_SINCE = "-since-"


def _new_copy(staging: str, since=None) -> str:
    """A folder for a staged copy; that of a window replacement also names the window's first partition."""
    name = f"{staging}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return name if since is None else f"{name}{_SINCE}{since}"


def _apply(
    spark: SparkSession, copy: str, path: str, schema: T.StructType, partition_by: str, cluster_by: Sequence[str],
    in_place: bool = False,
) -> None:
    """Bring ``path`` to what the staged ``copy`` says; repeating it changes nothing.

    The partitions that the copy holds are replaced.  If it replaces a window,
    the window's other partitions are emptied.  With ``in_place``, each file of
    the copy holds whole partitions and is written as read.
    """
    rows = read_table(spark, copy, schema)
    held = None
    if _SINCE in copy:
        since = F.lit(copy.rpartition(_SINCE)[2]).cast(schema[partition_by].dataType)
        target = read_table(spark, path, schema).where(F.col(partition_by) >= since)
        held = set(_partition_values(rows, partition_by))
        gone = sorted(set(_partition_values(target, partition_by)) - held)
        empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition_by]))
        for value in gone:
            empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={value}")
    if held is None or held:
        overwrite_partitions(rows, path, partition_by, cluster_by, **({"in_place": True} if in_place else {}))
    _mark_applied(spark, copy)


def _finish_pending(
    spark: SparkSession, path: str, staging: str, schema: T.StructType, partition_by: str, cluster_by: Sequence[str]
) -> None:
    """Put in place what refreshes that were stopped had already computed."""
    for copy in pending_copies(spark, staging):
        _apply(spark, copy, path, schema, partition_by, cluster_by)


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    partition_by: str,
    schema: T.StructType,
    staging: str,
    cluster_by: Sequence[str] = (),
) -> None:
    """Merge ``batch`` into the partitioned table at ``path`` by ``keys``.

    Matching keys take the batch's row, new keys are inserted and nothing is
    deleted.  A key holding a NULL equals nothing, so such rows are all kept
    from both sides.  ``partition_by`` must be a function of the key, so each
    key lives in one partition; only partitions holding batch rows are read
    and rewritten, through a staged copy in the folder ``staging``, which
    belongs to this table alone.  The batch is computed once.
    """
    _finish_pending(spark, path, staging, schema, partition_by, cluster_by)
    batch = stored(batch.select(*schema.fieldNames()), "merge-batch")
    touched = _partition_values(batch, partition_by)
    if not touched:
        return
    target = read_table(spark, path, schema).where(_in_partitions(partition_by, touched))
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    copy = _new_copy(staging)
    kept.unionByName(batch).write.options(**STORED_AS).parquet(copy)
    _apply(spark, copy, path, schema, partition_by, cluster_by)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` has ended well."""
    files, to_path = _file_system(spark, path)
    return files.exists(to_path(f"{path}/_SUCCESS"))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    files, to_path = _file_system(spark, path)
    return files.exists(to_path(path))


def fold_in(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    fold: Callable[[DataFrame], DataFrame],
    *,
    partition_by: str,
    schema: T.StructType,
    staging: str,
    cluster_by: Sequence[str] = (),
    in_place: bool = False,
) -> list:
    """Add ``batch`` to the table at ``path``, with ``fold`` reducing rows of one key to one.

    ``fold`` must give the same result whatever the order of the rows and
    however often one comes in (a maximum, a minimum, a distinct), so adding a
    batch twice changes nothing.  The table is made by its first batch.  Returns
    the values of ``partition_by`` that were rewritten.

    ``in_place`` is for a ``fold`` whose keys include ``partition_by``: rows are
    then moved once, to the tasks that fold and write their partition.
    """
    _finish_pending(spark, path, staging, schema, partition_by, cluster_by)
    batch = stored(batch.select(*schema.fieldNames()), "landed-batch")
    touched = _partition_values(batch, partition_by)
    if not touched:
        return []
    if exists(spark, path):
        target = read_table(spark, path, schema).where(_in_partitions(partition_by, touched))
        batch = target.unionByName(batch)
    if in_place:
        batch = batch.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), partition_by)
    copy = _new_copy(staging)
    fold(batch).select(*schema.fieldNames()).write.options(**STORED_AS).parquet(copy)
    _apply(spark, copy, path, schema, partition_by, cluster_by, in_place)
    return touched


def replace_partitions(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    *,
    partition_by: str,
    since,
    schema: T.StructType,
    staging: str,
    cluster_by: Sequence[str] = (),
) -> None:
    """Rewrite every partition of ``path`` from ``since`` on with ``batch``.

    Target rows dated ``since`` or later are replaced by the batch rows; a
    partition of that window with no batch row is emptied, and earlier
    partitions are left as they are.
    """
    _finish_pending(spark, path, staging, schema, partition_by, cluster_by)
    copy = _new_copy(staging, since)
    batch.select(*schema.fieldNames()).where(F.col(partition_by) >= F.lit(since)).write.options(**STORED_AS).parquet(copy)
    _apply(spark, copy, path, schema, partition_by, cluster_by)
