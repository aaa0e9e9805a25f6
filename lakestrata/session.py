"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the helpers
here read it from the running session and never invent a machine-local one.
"""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "lakestrata") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


#: The most bytes of files that one task reads, and the fewest parts that a shuffle deals rows to before small ones are joined.
READ_BYTES, SHUFFLE_PARTS = 16 * 1024 * 1024, 200


def configure(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on: UTC clock, adaptive execution, few tasks to list many folders, small tasks.

    Redemption lines take about twenty times their stored size in memory.  Tasks that sort them keep them there only if
    they get few; larger ones write them to disk and read them again.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Spark lists up to 10,000 folders with a task for each, whose results cost the driver more than the listing
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
    if spark.conf.get("spark.sql.files.maxPartitionBytes") == "134217728b":  # Spark's own choice, not the caller's
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
        spark.conf.set("spark.sql.files.openCostInBytes", str(READ_BYTES // 32))  # as many small files in a task as before
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < SHUFFLE_PARTS:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTS))
    return spark


#: The most rows, on average, that a task sorts in memory to write them to many files.
TASK_ROWS = 100_000


def file_tasks(rows: DataFrame) -> int:
    """How many tasks write ``rows`` to many small files: as many as a shuffle has, more where tasks would get too many rows.

    It counts the rows, so they should come straight from stored files, whose footers hold the number.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(rows.count() / TASK_ROWS))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  A job
    that needs it fails clearly when the session has none, rather than writing
    to a folder only one machine can see.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return shared_dir(spark)
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors can reach")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/lakestrata-jobs/{name}-{uuid.uuid4().hex[:12]}"
