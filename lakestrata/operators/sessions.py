"""Gap-based sessions that stay parallel when one member has a large share of the events.

A session of a member starts at its first event and whenever the gap to the
member's previous event exceeds ``gap``.  Spark's ``session_window`` sorts each
member's events in one task; a pooled member with a tenth of all events would
make that task the job.  Here the events are range-partitioned on (member,
time, tie-break), so a hot member spans many partitions.  Each partition finds
its session starts with a window over (partition, member); the first event of a
member in a partition compares against the member's last event in the previous
partition, and the start of the session it belongs to is carried across
partitions the same way.  Carries live in a table with one row per
(partition, member) pair, which is shuffled, not broadcast.  The sessions are
then one grouped aggregation with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(
    df: DataFrame, group: str, ts: str, tie: str, gap_seconds: float, partitions: int | None = None, end: str | None = None
) -> DataFrame:
    """Add ``session_start``: the time of the first event of the session each event belongs to.

    Rows with a NULL ``group`` or ``ts`` must have been removed; ``tie`` makes the
    order within a group total.  Rows that last, from ``ts`` to ``end``, may overlap.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, ts, tie).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_part", group).orderBy(ts, tie)
    earlier = (Window.unboundedPreceding, -1)
    with_prev = ranged.withColumn("_prev", F.max(end or ts).over(local.rowsBetween(*earlier)))
    segments = ranged.groupBy("_part", group).agg(F.max(end or ts).alias("_seg_last"))
    seg_order = Window.partitionBy(group).orderBy("_part")
    segments = segments.withColumn("_before", F.max("_seg_last").over(seg_order.rowsBetween(*earlier)))
    j = with_prev.join(segments.select("_part", group, "_before"), ["_part", group], "left")
    prev = F.greatest("_prev", "_before")
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev) > F.lit(int(gap_seconds * 1_000_000))
    flagged = j.withColumn("_start", F.when(prev.isNull() | gap, F.col(ts)))
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_local_start", F.max("_start").over(upto))
    carry = flagged.groupBy("_part", group).agg(F.max("_start").alias("_seg_start"))
    carry = carry.withColumn(
        "_carry", F.max("_seg_start").over(seg_order.rowsBetween(*earlier))
    ).select("_part", group, "_carry")
    out = flagged.join(carry, ["_part", group], "left").withColumn(
        "session_start", F.coalesce(F.col("_local_start"), F.col("_carry"))
    )
    return out.drop("_part", "_prev", "_before", "_start", "_local_start", "_carry")
