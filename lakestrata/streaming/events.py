"""Streaming jobs over the events feed: exactly-once ingest, de-duplication, hourly counts, joins.

The landing folder receives one Parquet file per events file (its lines as
``file_name, line_no, line``).  Lines are parsed with the same functions as
the batch loads, so a stream and a batch load of the same files agree.

Events can land weeks after they happened, and a single wrong clock can date one
years ahead.  No event is dropped for that: micro-batches compare their events with
those already stored for the same event days, so the look-up is bounded by event time
without a watermark.  ``late_hourly_counts`` shows the other choice: a short watermark
that drops late events on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.events import split_lines, typed_events
from lakestrata.functions.parse import as_bigint, as_day
from lakestrata.operators.sessions import session_starts
from lakestrata.sinks import store
from lakestrata.streaming.common import (
    EVENT_LINE_SCHEMA,
    FEED_SCHEMA,
    add_batch,
    file_stream,
    read_file_sink,
    read_upserts,
    run_available,
    to_files,
    to_upserts,
)

EVENT_COLUMNS = ["event_id", "ts", "customer_id", "event_type", "value"]


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed events with their ``file_name`` and ``line_no``; non-event lines dropped."""
    keep = ["file_name", "line_no"]
    return typed_events(split_lines(lines, "line", keep=keep), keep=keep)


def event_stream(spark: SparkSession, landing: str, files_per_trigger: int = 200) -> DataFrame:
    """Typed events streamed from the landing folder, oldest file first."""
    return parse_event_lines(file_stream(spark, landing, EVENT_LINE_SCHEMA, files_per_trigger))


def _day(ts: str = "ts") -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit("none"))


def add_new_events(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Store the micro-batch's events that are not in ``table`` yet and return them.

    Deliveries of one event share its timestamp, so only events stored for the same days are compared.
    Both sides are sorted for it, as the stored ids would pass through the driver if they were broadcast.
    """
    spark = batch.sparkSession
    order = ["file_name", "line_no", *[c for c in EVENT_COLUMNS if c != "event_id"]]
    batch = batch.select("event_id", *order).persist()  # parsing the lines costs most, and each use would do it again
    try:
        first = batch.groupBy("event_id").agg(F.min(F.struct(*order)).alias("e")).select("event_id", "e.*")
        new = first.select(*EVENT_COLUMNS, _day().alias("day"))
        if store.table_exists(spark, table):
            days = [r.day for r in batch.select(_day().alias("day")).distinct().collect()]
            known = store.read(spark, table).where(F.col("day").isin(days) & (F.col("_batch") != batch_id))
            new = new.join(known.select("event_id").hint("merge"), "event_id", "left_anti")
        add_batch(new, table, batch_id, "day")
    finally:
        batch.unpersist()
    return store.read(spark, table).where(F.col("_batch") == batch_id).select(*EVENT_COLUMNS)


def ingest_events(spark: SparkSession, landing: str, bronze: str, checkpoint: str, files_per_trigger: int = 200) -> DataFrame:
    """Stream event files into a typed bronze folder exactly once; re-running resumes from the checkpoint."""
    ev = event_stream(spark, landing, files_per_trigger).select("file_name", "line_no", *EVENT_COLUMNS)
    run_available(to_files(ev, bronze, checkpoint))
    return read_file_sink(spark, bronze)


def dedup_events(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int = 200) -> DataFrame:
    """Stream each distinct event id once, by its first delivery, into ``table``."""
    events = event_stream(spark, landing, files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        add_new_events(batch, batch_id, table)

    run_available(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))
    return store.read(spark, table).select(*EVENT_COLUMNS)


def _hourly(events: DataFrame) -> DataFrame:
    redeem_points = F.when(F.col("event_type") == "redeem", F.col("value")).otherwise(F.lit(0.0))
    return events.groupBy(F.window("ts", "1 hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(redeem_points), F.lit(0.0)).alias("points")
    ).select(F.col("window.start").alias("window_start"), "event_type", "events", "points")


def hourly_counts(spark: SparkSession, landing: str, work: str, checkpoint: str, files_per_trigger: int = 200) -> DataFrame:
    """Tumbling one-hour counts per event type over distinct events, however late they arrive.

    Each micro-batch adds the counts of its new events; reading sums them per hour.
    """
    events = event_stream(spark, landing, files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(_hourly(add_new_events(batch, batch_id, f"{work}/events")), f"{work}/counts", batch_id)

    run_available(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))
    return store.read(spark, f"{work}/counts").groupBy("window_start", "event_type").agg(
        F.sum("events").alias("events"), F.sum("points").alias("points")
    )


def member_sessions(
    spark: SparkSession, landing: str, work: str, checkpoint: str, gap_seconds: int = 30 * 60, files_per_trigger: int = 200
) -> DataFrame:
    """Member sessions (a longer gap starts a new one) over distinct events, however late they arrive.

    Each micro-batch adds pieces of sessions: a member's new events within one stretch of the clock as long as the
    gap, which always belong together.  Reading joins a member's pieces that overlap or lie within the gap, so late
    events extend or join sessions.  No member's events have to meet in one task, however many there are.
    """
    events = event_stream(spark, landing, files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = add_new_events(batch, batch_id, f"{work}/events").dropna(subset=["customer_id", "ts"])
        pieces = new.groupBy("customer_id", F.window("ts", f"{gap_seconds} seconds")).agg(
            F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "redeem").alias("redeems"),
        )
        add_batch(pieces.drop("window"), f"{work}/sessions", batch_id)

    run_available(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))
    pieces = store.read(spark, f"{work}/sessions").withColumnRenamed("session_start", "piece_start")
    joined = session_starts(pieces, "customer_id", "piece_start", "_batch", gap_seconds, end="session_end")
    return joined.groupBy("customer_id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events"), F.sum("redeems").alias("redeems")
    )


def late_hourly_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, watermark: str = "2 hours", files_per_trigger: int = 200
) -> DataFrame:
    """Hourly counts per event type that ignore events arriving more than ``watermark`` behind the stream."""
    ev = event_stream(spark, landing, files_per_trigger).withWatermark("ts", watermark)
    run_available(to_upserts(_hourly(ev), table, checkpoint))
    return read_upserts(spark, table, ["window_start", "event_type"])


def redeem_matches(
    spark: SparkSession, events_landing: str, feed_landing: str, work: str, files_per_trigger: int = 200
) -> DataFrame:
    """Per redeem event the number of distinct redemptions of the same member and UTC day (0 if none).

    Both streams are reduced to their distinct events and redemptions as they arrive.  Redemptions are
    counted per member and day before the join, so a member with many of both yields no pairs.
    """
    events = dedup_events(spark, events_landing, f"{work}/events", f"{work}/events_checkpoint", files_per_trigger)
    feed = file_stream(spark, feed_landing, FEED_SCHEMA, files_per_trigger).select(
        as_bigint("customerid").alias("customer_id"), as_day("redeemeddate").alias("day"), F.trim("redemptionid").alias("rid")
    ).dropna()

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.distinct(), f"{work}/redemptions", batch_id)

    run_available(feed.writeStream.option("checkpointLocation", f"{work}/feed_checkpoint").foreachBatch(add))
    counts = store.read(spark, f"{work}/redemptions").groupBy("customer_id", "day").agg(
        F.countDistinct("rid").alias("matches")
    )
    redeems = events.where((F.col("event_type") == "redeem") & F.col("customer_id").isNotNull())
    return redeems.withColumn("day", F.to_date("ts")).join(counts, ["customer_id", "day"], "left").select(
        "event_id", "customer_id", "ts", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )
