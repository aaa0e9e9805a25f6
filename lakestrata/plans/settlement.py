"""Money and member statements: what sponsors owe, what points are outstanding, what members did per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.parse import MONEY, as_decimal, as_int
from lakestrata.layers import Lake
from lakestrata.operators.current import current_lines, redemption_key
from lakestrata.plans.events import distinct_events
from lakestrata.plans.loads import new_lake
from lakestrata.plans.redemptions import current_redemptions, with_typed_fields
from lakestrata.session import new_work_dir
from lakestrata.sinks import store
from lakestrata.sources import tables as T

CENTS = "decimal(24,2)"


def _latest_change() -> Column:
    """Aggregate: the change that counts for a redemption, as a struct."""
    other = ["redemptionid", "op", "totalpointsredeemed", "cashbackamount", "postingdate", "reason_code"]
    return F.max(F.struct("change_seq", "changed_at", "change_id", *other))


def _billed() -> list[Column]:
    """What a line counts for, given its latest change ``c``, which cancels it or, if newer, replaces its points."""
    adjusted = F.when(F.col("c.changed_at") > F.col("landed_at"), as_decimal("c.totalpointsredeemed"))
    return [
        as_int("programid").alias("program_id"),
        F.date_format("day", "yyyyMM").alias("month"),
        F.coalesce(F.upper(F.trim("c.op")) == "D", F.lit(False)).alias("gone"),
        F.coalesce(adjusted, F.col("points")).cast(CENTS).alias("points"),
    ]


def sponsor_settlement(spark: SparkSession, root: str) -> DataFrame:
    """What each sponsor owes per month for redeemed points, after cancellations and adjustments.

    The latest change of a redemption cancels it or, if it is newer than the line, replaces its points.
    """
    changes = T.redemption_changes(spark, root).groupBy(redemption_key().alias("key"))
    latest = changes.agg(_latest_change().alias("c")).where("key IS NOT NULL")
    lines = current_redemptions(spark, root).where("day IS NOT NULL").join(latest, "key", "left").select(*_billed())
    rated = lines.join(T.programs(spark, root).select("program_id", "sponsor", "currency", "cents_per_point"), "program_id")
    owed = F.when(~F.col("gone"), F.col("points"))
    total = F.coalesce(F.sum(owed * F.col("cents_per_point")), F.lit(0))
    return rated.groupBy("sponsor", "currency", "month").agg(
        F.count_if(~F.col("gone")).alias("redemptions"),
        F.count_if("gone").alias("cancelled"),
        F.coalesce(F.sum(owed), F.lit(0)).cast(MONEY).alias("points"),
        (F.round(total, 0) / 100).cast(MONEY).alias("amount"),
    )


def settlement_moves(feed: DataFrame, changes: DataFrame, programs: DataFrame) -> DataFrame:
    """How each month's lines and changes moved the sponsors' statements: one row per statement and booked month.

    Each redemption is followed through the months in which something about it arrived.  Where it then counts
    differently, its old part leaves one statement and its new part enters another, so no statement is built twice.
    """
    lines = with_typed_fields(current_lines(feed.withColumn("booked_month", F.date_format("landed_at", "yyyyMM")), "booked_month"))
    lines = lines.select("key", "booked_month", F.struct("landed_at", "programid", "day", "points").alias("l"))
    arrived = changes.groupBy(redemption_key().alias("key"), F.date_format("changed_at", "yyyyMM").alias("booked_month"))
    changed = arrived.agg(_latest_change().alias("c")).dropna(subset=["key", "booked_month"])
    in_time = Window.partitionBy("key").orderBy("booked_month")
    known = lines.join(changed, ["key", "booked_month"], "full").select(
        "key", "booked_month", F.last("l", ignorenulls=True).over(in_time).alias("l"), F.max("c").over(in_time).alias("c")
    )
    counted = known.select("key", "booked_month", "l.*", "c").select("key", "booked_month", F.struct(*_billed()).alias("now"))
    moved = counted.withColumn("before", F.lag("now").over(in_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    parts = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("s")))
    signed = moved.select("booked_month", F.inline(parts)).select("booked_month", "sign", "s.*").where("month IS NOT NULL")
    rated = signed.join(programs.select("program_id", "sponsor", "currency", "cents_per_point"), "program_id")
    owed = F.when(~F.col("gone"), F.col("points") * F.col("sign")).cast(CENTS)
    sums = rated.groupBy("sponsor", "currency", "month", "booked_month").agg(
        F.sum(F.when(F.col("gone"), 0).otherwise(F.col("sign"))).alias("redemptions"),
        F.sum(F.when(F.col("gone"), F.col("sign")).otherwise(0)).alias("cancelled"),
        F.coalesce(F.sum(owed), F.lit(0)).cast(MONEY).alias("points"),
        F.coalesce(F.sum(owed * F.col("cents_per_point")), F.lit(0)).alias("cents"),
    )
    # amounts are rounded per statement, so a move is the difference of two rounded amounts
    statement = Window.partitionBy("sponsor", "currency", "month").orderBy("booked_month")
    amounts = sums.withColumn("amount", (F.round(F.sum("cents").over(statement), 0) / 100).cast(MONEY))
    earlier = F.coalesce(F.lag("amount").over(statement), F.lit(0))
    return amounts.select(
        "sponsor", "currency", "month", "booked_month", (F.col("booked_month") > F.col("month")).alias("correction"),
        "redemptions", "cancelled", "points", (F.col("amount") - earlier).cast(MONEY).alias("amount"),
    ).where("redemptions <> 0 OR cancelled <> 0 OR points <> 0 OR amount <> 0")


def book_settlement_months(moves: DataFrame, table: str, until: str | None = None) -> None:
    """Append the booked months that the table lacks, oldest first, up to month ``until`` (yyyyMM).

    Months up to the last one in the table are closed and never written again.  ``until`` should be a month that has ended.
    """
    spark = moves.sparkSession
    if store.table_exists(spark, table):
        closed = store.read(spark, table).agg(F.max("booked_month")).first()[0]
        moves = moves.where(F.col("booked_month") > F.lit(closed))
    if until is not None:
        moves = moves.where(F.col("booked_month") <= F.lit(until))
    store.append_batches(moves.withColumn("_batch", F.col("booked_month")), table, "_batch")


def settlement_corrections(spark: SparkSession, root: str, table: str | None = None, until: str | None = None) -> DataFrame:
    """What late lines, restatements, adjustments and cancellations changed in the sponsors' statements, by month booked."""
    table = table or f"{new_work_dir(spark, 'settlement_corrections')}/corrections"
    moves = settlement_moves(T.redemption_feed(spark, root), T.redemption_changes(spark, root), T.programs(spark, root))
    book_settlement_months(moves, table, until)
    return store.read(spark, table)


def member_statements(spark: SparkSession, root: str) -> DataFrame:
    """Each member's points per month: opening balance, redeemed, cancelled, other movements and closing balance.

    A member's statements run from the first account snapshot to the latest month of the table.  The opening
    balance of the first one is unknown, and so are its other movements.
    """
    snapshots = T.account_snapshots(spark, root).where("customer_id IS NOT NULL AND snapshot_date IS NOT NULL")
    month = F.trunc("snapshot_date", "month")
    latest = F.max(F.struct("snapshot_date", "updated_at", "points_balance"))["points_balance"]
    in_time = Window.partitionBy("customer_id").orderBy("from")
    end = F.lit(snapshots.agg(F.max(month)).first()[0]).cast("date")
    balances = snapshots.groupBy("customer_id", month.alias("from")).agg(latest.alias("closing")).select(
        "customer_id", "from", "closing", F.lag("closing").over(in_time).alias("earlier"),
        F.coalesce(F.add_months(F.lead("from").over(in_time), -1), end).alias("to"),
    )
    months = balances.select("*", F.explode(F.expr("sequence(`from`, `to`, interval 1 month)")).alias("m")).select(
        "customer_id", F.date_format("m", "yyyyMM").alias("month"), "closing",
        F.when(F.col("m") == F.col("from"), F.col("earlier")).otherwise(F.col("closing")).alias("opening"),
    )
    cancelled = T.redemption_changes(spark, root).where(F.upper(F.trim("op")) == "D").select(redemption_key().alias("key"))
    lines = current_redemptions(spark, root).where("member IS NOT NULL AND day IS NOT NULL AND points IS NOT NULL")
    marked = lines.join(cancelled.distinct().withColumn("gone", F.lit(True)), "key", "left")
    spent = marked.groupBy(F.col("member").alias("customer_id"), F.date_format("day", "yyyyMM").alias("month")).agg(
        F.sum(F.when(F.col("gone").isNull(), F.col("points"))).alias("redeemed"), F.sum(F.when(F.col("gone"), F.col("points"))).alias("cancelled")
    )
    redeemed, undone = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("redeemed", "cancelled"))
    return months.join(spent, ["customer_id", "month"], "left").select(
        "customer_id", "month", "opening", redeemed.alias("redeemed"), undone.alias("cancelled"),
        (F.col("closing") - F.col("opening") + redeemed).cast(MONEY).alias("other"), "closing",
    )


def points_liability(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding points and their value per program at every month end, from each account's latest balance.

    An account's balance enters its program's total in the month it is known and leaves it in the month
    of the next one, so the totals are running sums of few rows, however many months a balance stands.
    """
    order = ["snapshot_date", "updated_at", "points_balance", "program_id"]
    state = (
        T.account_snapshots(spark, root)
        .groupBy("customer_id", F.trunc("snapshot_date", "month").alias("month"))
        .agg(F.max(F.struct(*order)).alias("s"))
        .withColumn("until", F.lead("month").over(Window.partitionBy("customer_id").orderBy("month")))
    )
    moves = state.select(F.col("s.program_id").alias("program_id"), F.explode(F.array(
        F.struct("month", F.lit(1).alias("n"), F.coalesce("s.points_balance", F.lit(0)).alias("points")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"), (-F.coalesce("s.points_balance", F.lit(0))).alias("points")),
    )).alias("m")).select("program_id", "m.*").where("month IS NOT NULL")
    per_month = moves.groupBy("program_id", "month").agg(F.sum("n").alias("n"), F.sum(F.col("points").cast("decimal(28,0)")).alias("points"))
    first, last = (F.lit(m).cast("date") for m in state.agg(F.min("month"), F.max("month")).first())
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month")))
    grid = T.programs(spark, root).select("program_id", "currency", "cents_per_point", months.alias("month"))
    so_far = Window.partitionBy("program_id").orderBy("month")
    points = F.coalesce(F.sum("points").over(so_far), F.lit(0)).cast("decimal(28,0)")
    totals = grid.join(per_month, ["program_id", "month"], "left").select(
        "program_id", F.date_format("month", "yyyyMM").alias("month"), "currency", "cents_per_point",
        F.sum("n").over(so_far).alias("accounts"), points.alias("points"),
    )
    return totals.where("accounts > 0").select(
        "program_id", "month", "currency", "accounts", F.col("points").cast("decimal(38,0)").alias("points"),
        (F.round(F.col("points") * F.col("cents_per_point"), 0) / 100).cast(MONEY).alias("value"),
    )


MEMBER_MONTH_SQL = """
WITH activity AS (
  SELECT member, date_format(day, 'yyyyMM') AS month, 1 AS redemption, 0 AS event, points FROM redemption
  UNION ALL
  SELECT member, date_format(day, 'yyyyMM'), 0, 1, NULL FROM member_event
), months AS (
  SELECT member, month, sum(redemption) AS redemptions, sum(event) AS events,
         CAST(coalesce(sum(points), 0) AS DECIMAL(38,2)) AS points
  FROM activity WHERE member IS NOT NULL AND month IS NOT NULL GROUP BY member, month
), day_tier AS (
  SELECT customer_id, snapshot_date, max(struct(updated_at, trim(tier) AS tier)).tier AS tier
  FROM account WHERE snapshot_date IS NOT NULL GROUP BY customer_id, snapshot_date
), tiers AS (
  SELECT *, lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS replaced_on FROM day_tier
)
SELECT months.*, tier FROM months LEFT JOIN tiers
ON customer_id = member AND snapshot_date <= last_day(to_date(month, 'yyyyMM'))
AND (replaced_on IS NULL OR replaced_on > last_day(to_date(month, 'yyyyMM')))
"""


def gold_member_month(spark: SparkSession, root: str, lake: Lake | None = None, sql: str = MEMBER_MONTH_SQL) -> DataFrame:
    """Gold table of each member's redemptions, events, points and tier per month, made by SQL over three trusted tables."""
    lake = lake or new_lake(spark, "gold_member_month")
    lake.write(current_redemptions(spark, root).select("member", "day", "points"), "trusted", "redemption")
    events = distinct_events(spark, root).select(F.col("customer_id").alias("member"), F.to_date("ts").alias("day"))
    lake.write(events, "trusted", "member_event")
    lake.write(T.account_snapshots(spark, root).select("customer_id", "snapshot_date", "updated_at", "tier"), "trusted", "account")
    lake.combine(["redemption", "member_event", "account"], "member_month", sql)
    return lake.read("gold", "member_month").select("member", "month", "redemptions", "events", "points", "tier")
