"""Batch analytics over the events feed: de-duplication, sessions, funnel and props.

All jobs parse the raw lines with the same functions as the loads and the
streams.  Repeated deliveries of an event id count once, keeping the first
line by (file_name, line_no).
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.events import props_fields
from lakestrata.operators.sessions import session_starts
from lakestrata.sources import tables as T
from lakestrata.streaming.events import parse_event_lines


def events_with_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed events with their file and line, every delivery kept."""
    return parse_event_lines(T.event_lines(spark, root))


def first_deliveries(events: DataFrame) -> DataFrame:
    """Each event id once: its first line by (file_name, line_no)."""
    w = Window.partitionBy("event_id").orderBy("file_name", "line_no")
    return events.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    return first_deliveries(events_with_lines(spark, root))


SESSION_GAP_SECONDS = 30 * 60


def sessions(events: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per member session (a gap above ``gap_seconds`` starts a new one): start, end, events, redeems."""
    ev = events.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())
    tagged = session_starts(ev, "customer_id", "ts", "event_id", gap_seconds)
    return tagged.groupBy("customer_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "redeem").alias("redeems"),
    ).select("customer_id", "session_start", "session_end", "events", "redeems")


def events_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Member sessions over de-duplicated events; a gap above thirty minutes starts a new session."""
    return sessions(distinct_events(spark, root))


def events_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: members who viewed, who viewed and added to cart, who did both and redeemed."""
    ev = distinct_events(spark, root).where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())
    per = ev.groupBy(F.to_date("ts").alias("day"), "customer_id").agg(
        F.max((F.col("event_type") == "view_item").cast("int")).alias("v"),
        F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("c"),
        F.max((F.col("event_type") == "redeem").cast("int")).alias("r"),
    )
    return per.groupBy("day").agg(
        F.count_if(F.col("v") == 1).alias("viewers"),
        F.count_if((F.col("v") == 1) & (F.col("c") == 1)).alias("adders"),
        F.count_if((F.col("v") == 1) & (F.col("c") == 1) & (F.col("r") == 1)).alias("redeemers"),
    )


def events_props_extract(spark: SparkSession, root: str) -> DataFrame:
    """Channel, item id and search text pulled from each event line's JSON props."""
    ev = events_with_lines(spark, root)
    p = props_fields("props")
    return ev.select(
        "file_name",
        "line_no",
        p["channel"].alias("channel"),
        p["item_id"].try_cast("bigint").alias("item_id"),
        p["q"].alias("query"),
    )


def redeem_events(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated redeem events of known members."""
    return distinct_events(spark, root).where(
        (F.col("event_type") == "redeem") & F.col("customer_id").isNotNull()
    ).select("event_id", "customer_id", "ts")


#: How Spark names the type of a JSON value, and what the report calls it.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def property_drift(events: DataFrame) -> DataFrame:
    """Per month every top-level property of the events' JSON ``props``, whatever its name, with its types and use.

    Events without a time, or whose props are no JSON object or name a property twice, are left out.  ``is_new`` marks a property's
    first month with a type.
    """
    objects = events.where("ts IS NOT NULL").select("ts", F.try_parse_json("props").alias("props"))
    objects = objects.where(F.schema_of_variant("props").startswith("OBJECT"))
    found = objects.lateralJoin(events.sparkSession.tvf.variant_explode(F.col("props").outer()))
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)  # numbers have several names
    use = found.groupBy(
        F.date_format("ts", "yyyyMM").alias("month"), F.col("key").alias("property"),
        F.coalesce(F.element_at(names, kind), F.lit("number")).alias("type"),
    ).agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    months = Window.partitionBy("property", "type").orderBy("month")
    return use.withColumn("is_new", F.row_number().over(months) == 1)


def event_property_drift(spark: SparkSession, root: str) -> DataFrame:
    """How the JSON properties of events change from month to month, to notice senders that change their format."""
    return property_drift(distinct_events(spark, root))


def frequent_paths(histories: DataFrame, share: float = 0.05, longest: int = 100) -> DataFrame:
    """Paths of event types that at least ``share`` of the ``histories`` (column ``types``, in order) contain.

    Other events may lie between the steps.  Paths grow step by step from frequent ones, so only those are counted.
    ``longest`` ends the search; no path of more steps is found.
    """
    histories = histories.select(F.transform("types", lambda t: F.array(t)).alias("sequence"))
    total = histories.count()
    search = PrefixSpan(minSupport=share, maxPatternLength=longest, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(histories)
    steps = F.flatten("sequence")
    return found.where(F.col("freq") >= total * share).select(
        F.array_join(steps, " > ").alias("path"), F.size(steps).alias("steps"), F.col("freq").alias("members"),
        (F.col("freq") / total).alias("share"),
    )


def frequent_event_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths of events that many members share, such as searching, viewing and then redeeming."""
    events = distinct_events(spark, root).dropna(subset=["customer_id", "ts", "event_type"])
    ordered = F.array_sort(F.collect_list(F.struct("ts", "event_id", "event_type")))
    return frequent_paths(events.groupBy("customer_id").agg(ordered.alias("e")).select(F.col("e.event_type").alias("types")))
