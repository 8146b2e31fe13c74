"""Session settings the jobs rely on, and where they keep written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


#: Tasks that list the folders of a partitioned table; Spark's default is one per folder.
LISTING_TASKS = 64


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings that every job relies on.

    Timestamps in the logs are instants and every day in the model is a UTC
    calendar day.  The column functions in ``ledgerspan.functions`` are
    written to be independent of the session zone, but user-written
    expressions and ``show()`` output are not, so the zone is pinned to UTC.

    Tables by day have thousands of folders; listing them takes a few dozen
    tasks instead of thousands.  Where the tables lie on a local disk, each file
    would get a checksum file beside it; leaving those out halves the files.
    Other file systems keep no such files and ignore the setting.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))
    root = spark._jvm.org.apache.hadoop.fs.Path(storage_root(spark))
    root.getFileSystem(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable intermediate data.

    Read from ``spark.checkpoint.dir`` (the session configuration, then the
    SparkContext's checkpoint directory).  Jobs that write tables put them
    under this folder, so that executors on any machine can read them back
    and a lost executor never loses a stage's input.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a "
            "shared folder; set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the storage root.

    Every run writes into its own folder, so concurrent or repeated runs never
    overwrite one another and nothing written earlier needs deleting.
    """
    return f"{storage_root(spark)}/ledgerspan/{job}-{uuid.uuid4().hex[:12]}"
