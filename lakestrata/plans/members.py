"""Jobs about members: double enrolment in households, reach over ranges of months, yearly points limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions import budget
from lakestrata.functions.parse import as_bigint, as_day, as_int
from lakestrata.layers import Lake
from lakestrata.operators.intervals import overlapping_pairs
from lakestrata.plans.loads import new_lake
from lakestrata.plans.redemptions import current_redemptions
from lakestrata.sinks import store
from lakestrata.sources import tables as T


def enrolment_periods(accounts: DataFrame) -> DataFrame:
    """From when to when each customer held which open account, by the snapshots: ``household``, ``program_id``,
    ``customer_id``, ``overlap_from`` and ``overlap_to`` (the next snapshot's day; null for the last)."""
    state = F.struct(
        "updated_at", F.upper(F.trim("status")).alias("status"), "program_id", F.trim("householdid").alias("household")
    )
    states = accounts.groupBy("customer_id", F.col("snapshot_date").alias("overlap_from")).agg(F.max(state).alias("s"))
    following = Window.partitionBy("customer_id").orderBy("overlap_from")
    periods = states.withColumn("overlap_to", F.lead("overlap_from").over(following))
    return periods.select("s.household", "s.program_id", "s.status", "customer_id", "overlap_from", "overlap_to").where(
        "NOT status <=> 'CLOSED' AND program_id IS NOT NULL AND household != ''"
    ).drop("status")


def household_double_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Members of one household who held open accounts in the same program at the same time, a row per overlap.

    Programs grant some benefits once per household; these pairs are where they may have been granted twice.
    """
    periods = enrolment_periods(T.account_snapshots(spark, root))
    pairs = overlapping_pairs(periods, ["household", "program_id"], "customer_id", "overlap_from", "overlap_to")
    return pairs.withColumnsRenamed({"a": "customer_a", "b": "customer_b"})


#: Base-2 logarithm of the hash values a summary keeps; counts up to that are exact, larger ones err by about 0.55%.
REACH_LOG_VALUES = 15


def member_summaries(feed: DataFrame) -> DataFrame:
    """A mergeable summary of the members with a line, per program and month of redemption."""
    lines = feed.select(
        as_int("programid").alias("program_id"), F.date_format(as_day("redeemeddate"), "yyyyMM").alias("month"),
        as_bigint("customerid").alias("member"),
    ).dropna()
    return lines.groupBy("program_id", "month").agg(F.theta_sketch_agg("member", REACH_LOG_VALUES).alias("members"))


def reach_ranges(summaries: DataFrame) -> DataFrame:
    """Estimated distinct members per program for every range between two of its months.

    Each range is the one that ends a month earlier plus that month, so no summary is merged for it again.
    """
    first = summaries.select(F.col("program_id").alias("_program"), F.col("month").alias("from_month"))
    ranges = summaries.join(first, (F.col("program_id") == F.col("_program")) & (F.col("from_month") <= F.col("month")))
    growing = Window.partitionBy("program_id", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.theta_sketch_estimate(F.theta_union_agg("members", REACH_LOG_VALUES).over(growing))
    return ranges.select("program_id", "from_month", F.col("month").alias("to_month"), reached.alias("members"))


def member_reach_ranges(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """How many different members redeemed in each program, over any range of months.

    The monthly summaries are stored as a gold table; ranges are answered from it without the feed.
    """
    lake = lake or new_lake(spark, "member_reach_ranges")
    lake.write(member_summaries(T.redemption_feed(spark, root)), "gold", "member_summaries")
    return reach_ranges(lake.read("gold", "member_summaries"))


YEARLY_LIMIT = 30_000

BUDGET_SQL = """
SELECT key, member, day, points, accepted, remaining
FROM within_budget(
  TABLE(SELECT key, member, year(day) AS year, day, points FROM redemption) PARTITION BY (member, year) ORDER BY (day, key),
  {limit})
"""


def member_budget_use(spark: SparkSession, root: str, lake: Lake | None = None, sql: str = BUDGET_SQL.format(limit=YEARLY_LIMIT)) -> DataFrame:
    """Which redemptions a yearly points limit per member would have let through, and what each left of it.

    The rule is the table function ``within_budget``; callers may pass SQL that applies it to other rows and limits.
    """
    lake = lake or new_lake(spark, "member_budget_use")
    budget.register(spark)
    lines = current_redemptions(spark, root).select("key", "member", "day", "points").dropna()
    lake.write(lines, "trusted", "redemption")
    return store.read(spark, lake.combine(["redemption"], "budget_use", sql))
