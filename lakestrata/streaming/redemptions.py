"""Streaming jobs over the redemption feed and its change set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.parse import MONEY, as_decimal
from lakestrata.operators.changes import VALUE_COLUMNS, replay_changes
from lakestrata.sinks import store
from lakestrata.streaming.common import CHANGE_SCHEMA, FEED_SCHEMA, add_batch, file_stream, run_available


def daily_points(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int = 200) -> DataFrame:
    """Running totals per UTC landing day as redemption files arrive: lines, points, distinct members.

    Each micro-batch adds its totals per landing day and member; reading sums them.  So the member count
    is exact and a file that arrives days late still counts.
    """
    lines = file_stream(spark, landing, FEED_SCHEMA, files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        per_member = batch.groupBy(F.to_date("landed_at").alias("landing_day"), F.trim("customerid").alias("member")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(as_decimal("totalpointsredeemed")).alias("points")
        )
        add_batch(per_member, table, batch_id)

    run_available(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))
    return store.read(spark, table).groupBy("landing_day").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("points").cast(MONEY).alias("points"),
        F.countDistinct("member").alias("members"),
    )


KEY = "redemptionid"
ROW_COLUMNS = [KEY, *VALUE_COLUMNS, "updated_at"]
BUCKETS = 32


def _bucketed(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int"))


def trusted_rows(spark: SparkSession, table: str) -> DataFrame:
    """The bucketed trusted table as it is now: of each bucket, the rows of its latest rewrite."""
    versions = store.read(spark, table)
    latest = versions.groupBy("bucket").agg(F.max("_batch").alias("_batch"))
    return versions.join(latest, ["bucket", "_batch"], "left_semi").where(F.col(KEY).isNotNull()).select(*ROW_COLUMNS)


def change_upserts(
    spark: SparkSession, base: DataFrame, changes_landing: str, work: str, files_per_trigger: int = 50
) -> DataFrame:
    """Apply the change feed to trusted redemptions as a stream; the final rows do not depend on batching.

    Redemptions and changes are stored in buckets by key.  Each micro-batch logs its changes, then
    rewrites the buckets of the trusted table that they fall in, from those buckets' original rows and
    logged changes.  Changes that arrive out of sequence are so still applied in sequence order, and a
    micro-batch that is run again finds its work done.
    """
    original, log, trusted = f"{work}/original", f"{work}/changes", f"{work}/trusted"
    store.append_once(_bucketed(base.select(*ROW_COLUMNS)), original, "seed", "bucket")
    seed = store.read(spark, original).withColumn("_batch", F.lit(-1).cast("bigint"))
    store.append_once(seed, trusted, "seed", "bucket")

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_batch(_bucketed(batch.where(F.col(KEY).isNotNull())), log, batch_id, "bucket")
        logged = store.read(spark, log)
        touched = [r.bucket for r in logged.where(F.col("_batch") == batch_id).select("bucket").distinct().collect()]
        if not touched:
            return
        own = F.col("bucket").isin(touched)
        rows = store.read(spark, original).where(own).select(*ROW_COLUMNS)
        rebuilt = replay_changes(rows, logged.where(own).drop("bucket", "_batch"), KEY).select(*ROW_COLUMNS)
        # a row without a key marks each rewritten bucket, so one that lost all its rows counts as rewritten
        marks = spark.createDataFrame([(b,) for b in touched], "bucket int").select(
            *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ROW_COLUMNS], "bucket"
        )
        add_batch(_bucketed(rebuilt).unionByName(marks), trusted, batch_id, "bucket")

    stream = file_stream(spark, changes_landing, CHANGE_SCHEMA, files_per_trigger)
    run_available(stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(apply))
    return trusted_rows(spark, trusted)
