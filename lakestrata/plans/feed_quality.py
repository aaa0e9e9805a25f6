"""Quality, reconciliation and profiling jobs over the landing feeds.

These jobs look at every delivered line (repeats included) unless stated
otherwise; they find duplicates, unusable values, orphans and gaps, and
produce reports or quarantine tables a data team acts on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.parse import MONEY, as_bigint, as_day, as_decimal, year_month_prefix
from lakestrata.operators.components import min_label_components
from lakestrata.layers import Lake
from lakestrata.plans.loads import new_lake
from lakestrata.sources import tables as T


def monthly_category_cashback(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct customers and cashback per month and category over every trusted line."""
    feed = T.redemption_feed(spark, root)
    return (
        feed.select(
            year_month_prefix("redeemeddate").alias("month"),
            F.col("categoryname").alias("category"),
            "customerid",
            as_decimal("cashbackamount").alias("cash"),
        )
        .groupBy("month", "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("customerid").alias("customers"),
            F.sum("cash").cast(MONEY).alias("cashback"),
        )
    )


def late_arrival_report(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Per landing month: lines, lines landing more than ``late_days`` after redemption, worst lag, late share."""
    feed = T.redemption_feed(spark, root)
    rows = feed.select(
        F.date_format("landed_at", "yyyyMM").alias("landing_month"),
        F.datediff(F.to_date("landed_at"), as_day("redeemeddate")).alias("lag"),
    ).where(F.col("lag").isNotNull())
    return rows.groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag") > late_days).alias("late"),
        F.max("lag").cast("int").alias("max_lag"),
    ).withColumn("late_share", F.col("late").cast("double") / F.col("lines").cast("double"))


def exact_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once with identical content in all 40 columns, with their copy count."""
    feed = T.redemption_feed(spark, root)
    counts = feed.groupBy(*T.FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1).select("redemptionid", "source_file", "landed_at", "copies")


def redeemed_date_reason(c: str = "redeemeddate"):
    """Why a redeemed date is unusable: missing, format (not eight digits) or invalid (no such day); NULL if fine."""
    t = F.trim(F.col(c))
    return (
        F.when(t.isNull() | (t == ""), "missing")
        .when(~t.rlike(r"^[0-9]{8}$"), "format")
        .when(F.try_to_timestamp(t, F.lit("yyyyMMdd")).isNull(), "invalid")
    )


def split_by_redeemed_date(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines unchanged, quarantined lines with a ``reason`` column)."""
    tagged = feed.withColumn("reason", redeemed_date_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def date_quality_quarantine(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Redemption lines whose redeemed date is missing, wrongly formatted or not a real day.

    They are written to quarantine, all other lines to the trusted table.
    """
    lake = lake or new_lake(spark, "date_quality_quarantine")
    good, bad = split_by_redeemed_date(T.redemption_feed(spark, root))
    lake.write(bad, "quarantine", "redemption_dates")
    lake.write(good, "trusted", "redemption")
    return lake.read("quarantine", "redemption_dates").select("redemptionid", "source_file", "redeemeddate", "reason")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blanks (string values empty after trimming) and exact distinct values.

    The table is unpivoted to (column, value) once; a grouped count on that
    pair (combined map-side) gives all four measures for every column in two
    aggregations instead of one distinct-count pass per column.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(c in string_cols).alias("is_text"))
            for c in df.columns
        ]
    )
    cells = df.select(F.inline(pairs))
    per_value = cells.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and distinct values for every column of the redemption feed."""
    return column_profile(T.redemption_feed(spark, root)).select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
    )


def mask_email(c: str = "emailaddress"):
    """(masked address, SHA-256 of the normalised address) for an email column.

    The address is trimmed and lower-cased first, so spellings that differ only
    in case or surrounding spaces hash alike and stay joinable.
    """
    e = F.lower(F.trim(F.col(c)))
    email = F.when(e != "", e)
    parts = F.split(email, "@")
    masked = F.when(
        F.size(parts) == 2, F.concat(F.substring(parts[0], 1, 1), F.lit("***@"), parts[1])
    )
    return masked, F.sha2(email, 256)


def email_mask(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Every feed line's redemption id with its email masked and hashed, stored without any clear-text email."""
    lake = lake or new_lake(spark, "email_mask")
    masked, hashed = mask_email()
    rows = T.redemption_feed(spark, root).select("redemptionid", masked.alias("masked"), hashed.alias("email_hash"))
    lake.write(rows, "trusted", "redemption_email")
    return lake.read("trusted", "redemption_email")


def household_split_check(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose household point splits do not add up to the line's total points."""
    feed = T.redemption_feed(spark, root)
    split = sum(F.coalesce(as_decimal(f"pointsredeemedhh{i}"), F.lit(0)) for i in (1, 2, 3))
    rows = feed.select("redemptionid", "source_file", as_decimal("totalpointsredeemed").alias("points"), split.cast(MONEY).alias("split_total"))
    return rows.where(F.col("points").isNotNull() & (F.col("points") != F.col("split_total")))


def changes_without_redemption(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change records naming a redemption that never appears in the feed."""
    changes = T.redemption_changes(spark, root).distinct()
    feed_keys = T.redemption_feed(spark, root).select(F.trim("redemptionid").alias("rid")).where(F.col("rid").isNotNull())
    keyed = changes.withColumn("rid", F.trim("redemptionid")).where(F.col("rid").isNotNull())
    return keyed.join(feed_keys, "rid", "left_anti").select("change_id", "redemptionid", "op", "changed_at")


def changes_apply_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per redemption: changes, highest sequence, sequence gaps and ties, and changes arriving out of order."""
    changes = T.redemption_changes(spark, root).withColumn("redemptionid", F.trim("redemptionid"))
    changes = changes.where(F.col("redemptionid").isNotNull()).distinct()
    w = Window.partitionBy("redemptionid").orderBy("changed_at", "change_id")
    flagged = changes.withColumn("_down", (F.col("change_seq") < F.lag("change_seq").over(w)).cast("int"))
    per = flagged.groupBy("redemptionid").agg(
        F.count(F.lit(1)).alias("changes"),
        F.max("change_seq").cast("int").alias("max_seq"),
        F.countDistinct("change_seq").alias("_distinct"),
        F.coalesce(F.sum("_down"), F.lit(0)).cast("bigint").alias("out_of_order"),
    )
    return per.select(
        "redemptionid",
        "changes",
        "max_seq",
        (F.col("max_seq") - F.col("_distinct")).cast("bigint").alias("gaps"),
        (F.col("changes") - F.col("_distinct")).cast("bigint").alias("ties"),
        "out_of_order",
    )


def file_lineage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct redemption ids and landing time per landing file."""
    feed = T.redemption_feed(spark, root)
    return feed.groupBy(F.col("source_file").alias("filename")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("redemptionid").alias("distinct_keys"),
        F.max("landed_at").alias("landed_at"),
    )


def feed_control_report(feed: DataFrame, events: DataFrame, control: DataFrame) -> DataFrame:
    """Delivered line counts per landing file against the sender's declared counts, with a status."""
    delivered = feed.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("actual_rows")).withColumn(
        "feed", F.lit("redemption")
    ).unionByName(
        events.where(F.col("line_no") >= 1)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("actual_rows"))
        .withColumn("feed", F.lit("events"))
    )
    w = Window.partitionBy("file_name", "feed").orderBy(F.col("landed_at").desc(), F.col("declared_rows").desc_nulls_last())
    ctl = (
        control.select("file_name", "feed", "landed_at", "declared_rows")
        .distinct()
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("file_name", "feed", "declared_rows", F.lit(True).alias("_has_control"))
    )
    j = ctl.join(delivered, ["file_name", "feed"], "full")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_has_control") & (actual == 0), "missing")
        .when(F.col("_has_control").isNull(), "unannounced")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != actual, "mismatch")
        .otherwise("ok")
    )
    return j.select("file_name", "feed", "declared_rows", actual.alias("actual_rows"), status.alias("status"))


def feed_control_check(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Landing files reconciled against the control records: declared vs delivered rows and a status.

    The report is written, and the lines of files that fail go to quarantine.
    """
    lake = lake or new_lake(spark, "feed_control_check")
    feed, events = T.redemption_feed(spark, root), T.event_lines(spark, root)
    lake.write(feed_control_report(feed, events, T.feed_files(spark, root)), "trusted", "feed_control")
    report = lake.read("trusted", "feed_control")
    lake.write(quarantine_failed_files(feed, report), "quarantine", "redemption_files")
    lake.write(quarantine_failed_files(events, report, "file_name", "events"), "quarantine", "event_files")
    return report


def quarantine_failed_files(feed: DataFrame, report: DataFrame, file_col: str = "source_file", feed_name: str = "redemption") -> DataFrame:
    """The lines of ``feed`` whose landing file did not pass the control check."""
    bad = report.where((F.col("feed") == feed_name) & (F.col("status") != "ok")).select(F.col("file_name").alias(file_col))
    return feed.join(bad, file_col, "left_semi")


def approx_distinct_members(spark: SparkSession, root: str, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Estimated distinct members per program and month; groups that may be small are counted exactly.

    HyperLogLog++ gives every group an estimate in one map-side-combined pass.
    Groups whose estimate could hide an exact count under ``exact_below`` get an
    exact distinct count over just their lines, so small counts are never off.
    """
    feed = T.redemption_feed(spark, root)
    rows = feed.select(
        F.trim("programid").alias("program"),
        year_month_prefix(F.trim("redeemeddate")).alias("month"),
        F.trim("customerid").alias("member"),
    ).where(F.col("member").isNotNull())
    est = rows.groupBy("program", "month").agg(F.approx_count_distinct("member", rsd).alias("est"))
    small = est.where(F.col("est") < 2 * exact_below).select("program", "month")
    cond = (rows["program"].eqNullSafe(small["program"])) & (rows["month"].eqNullSafe(small["month"]))
    exact = rows.join(small, cond, "left_semi").groupBy("program", "month").agg(
        F.countDistinct("member").alias("exact")
    )
    on = est["program"].eqNullSafe(exact["program"]) & est["month"].eqNullSafe(exact["month"])
    return est.join(exact, on, "left").select(
        est["program"], est["month"], F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("members")
    )


def accounts_without_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that never appear as a member in the redemption feed, with their latest snapshot date."""
    accounts = T.account_snapshots(spark, root).groupBy("customer_id").agg(F.max("snapshot_date").alias("last_snapshot"))
    members = T.redemption_feed(spark, root).select(as_bigint("customerid").alias("customer_id")).where(
        F.col("customer_id").isNotNull()
    )
    return accounts.join(members, "customer_id", "left_anti")


def account_tier_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of tier changes between consecutive snapshots of each account."""
    snaps = T.account_snapshots(spark, root).distinct().withColumn("tier", F.trim("tier")).where(F.col("tier").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("snapshot_date", "updated_at", "tier")
    pairs = snaps.select("customer_id", F.lag("tier").over(w).alias("from_tier"), F.col("tier").alias("to_tier"))
    moves = pairs.where(F.col("from_tier").isNotNull() & (F.col("from_tier") != F.col("to_tier")))
    return moves.groupBy("from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("customer_id").alias("customers")
    )


def household_components(spark: SparkSession, root: str) -> DataFrame:
    """Members grouped into households through shared emails or bank customer numbers."""
    snaps = T.account_snapshots(spark, root)
    email = F.lower(F.trim("email"))
    bank = F.trim("bankcustomernumber")
    ids = snaps.select(
        "customer_id",
        F.explode(
            F.array(
                F.when(email != "", F.concat(F.lit("e:"), email)),
                F.when(bank != "", F.concat(F.lit("b:"), bank)),
            )
        ).alias("ident"),
    ).where(F.col("ident").isNotNull())
    nodes = snaps.select("customer_id").where(F.col("customer_id").isNotNull())
    groups = min_label_components(ids, nodes, "customer_id", "ident")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
