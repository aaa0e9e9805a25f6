"""Jobs that keep stored tables right and fast: text landings, merges on conditions, bucket rewrites, compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.events import CSV_OPTIONS, RAW_FIELDS
from lakestrata.functions.parse import as_bigint, as_day, as_int, file_name_of, year_month_prefix
from lakestrata.layers import Lake, MergeSpec
from lakestrata.operators.current import current_lines
from lakestrata.operators.merge import merge
from lakestrata.plans.loads import (
    change_merge_source, change_merge_target, is_delete, is_newer, new_lake, not_delete, utc_now,
)
from lakestrata.session import new_work_dir
from lakestrata.sinks import parts
from lakestrata.sources import tables as T
from lakestrata.sources.landing import read_format, rename_positional, with_source_file

# How the sender writes the feed: a quote inside a value is doubled, and values may hold line breaks.
FEED_TEXT = dict(sep="|", header=True, quote='"', escape='"', lineSep="\n")


def redemption_text_load(
    spark: SparkSession, path: str, fmt: str = "csv", lake: Lake | None = None, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Load every redemption file under ``path`` into the raw table, replacing what it held.

    Columns are named by position, whatever the header says.  A file with another number of
    columns stops the load, and the table keeps its rows.  Empty fields become NULL.
    """
    lake = lake or new_lake(spark, "redemption_text_load")
    names = T.REDEMPTION_COLUMNS
    landed = read_format(spark, path, fmt, **FEED_TEXT, multiLine=True, mode="FAILFAST")
    tagged = rename_positional(with_source_file(landed), [*names, "filename"])
    lines = tagged.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in names],
        F.lit(load_ts or utc_now()).cast("timestamp").alias("created_at"),
        year_month_prefix(F.nullif(F.col("redeemeddate"), F.lit(""))).alias("redeemed_year_month"),
        "filename",
    )
    lake.write(lines, "raw", "redemption_text")
    return lake.read("raw", "redemption_text")


def events_text_load(spark: SparkSession, path: str, fmt: str = "csv", lake: Lake | None = None) -> DataFrame:
    """Load every headerless event file below ``path`` into the raw table, replacing what it held.

    Files lie in folders named after the day they landed.  Each line keeps its file's name and that of the folder, so
    a late or repeated delivery can be traced.  Header lines are ordinary lines.  Missing and empty fields are
    NULL, fields beyond the sixth are dropped.
    """
    lake = lake or new_lake(spark, "events_text_load")
    schema = ", ".join(f"{c} string" for c in RAW_FIELDS)  # stated, so that no file's first line decides it
    landed = with_source_file(read_format(spark, path, fmt, schema, **CSV_OPTIONS, recursiveFileLookup=True))
    folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    lines = landed.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_FIELDS], "filename",
        file_name_of(folder).alias("landing_day"),
    )
    lake.write(lines, "raw", "events_text")
    return lake.read("raw", "events_text")


# ---- merges on conditions ---------------------------------------------------------------------

CONTACT_COLUMNS = ["householdid", "bankcustomernumber", "email"]


def _latest_contact(rows: DataFrame) -> DataFrame:
    """The latest contact details of each member and program; a missing program counts as one."""
    latest = F.max(F.struct("updated_at", *CONTACT_COLUMNS)).alias("latest")
    found = rows.groupBy("customer_id", "program_id").agg(latest)
    return found.select("customer_id", "program_id", *[f"latest.{c}" for c in [*CONTACT_COLUMNS, "updated_at"]])


def feed_contacts(feed: DataFrame) -> DataFrame:
    """Members' latest contact details as their redemptions give them."""
    return _latest_contact(feed.select(
        as_bigint("customerid").alias("customer_id"), as_int("programid").alias("program_id"), "householdid",
        "bankcustomernumber", F.col("emailaddress").alias("email"), F.col("landed_at").alias("updated_at"),
    ).dropna(subset=["customer_id"]))


def member_contact_merge(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Account contacts brought up to date with newer ones from the redemption feed, by member and program."""
    lake = lake or new_lake(spark, "member_contact_merge")
    if not lake.exists("trusted", "member_contact"):
        lake.write(_latest_contact(T.account_snapshots(spark, root)), "trusted", "member_contact")
    same = (F.col("s.customer_id") == F.col("t.customer_id")) & F.col("s.program_id").eqNullSafe(F.col("t.program_id"))
    lake.write(feed_contacts(T.redemption_feed(spark, root)), "trusted", "member_contact", MergeSpec([], is_newer(), on=same))
    return lake.read("trusted", "member_contact")


def closed_periods(accounts: DataFrame) -> DataFrame:
    """When each account was closed: from ``day`` up to, not including, ``until`` (NULL: still closed)."""
    status = F.upper(F.trim("status"))
    states = accounts.where(F.col("snapshot_date").isNotNull()).groupBy("customer_id", "snapshot_date").agg(
        F.max(F.struct("updated_at", status.alias("status"))).alias("state")
    )
    following = F.expr("lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date)")
    return states.select(
        F.col("customer_id").alias("member"), F.col("snapshot_date").alias("day"), following.alias("until"), "state.status"
    ).where("status = 'CLOSED'").drop("status")


def closed_account_purge(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Trusted redemptions without those made while the member's account was closed."""
    lake = lake or new_lake(spark, "closed_account_purge")
    if not lake.exists("trusted", "redemption"):
        lines = current_lines(T.redemption_feed(spark, root)).select(
            "key", as_bigint("customerid").alias("member"), as_day("redeemeddate").alias("day"), "totalpointsredeemed"
        )
        lake.write(lines, "trusted", "redemption")
    unset = F.lit(None).cast("string")  # the merge only deletes, so it takes no values from the source
    closed = closed_periods(T.account_snapshots(spark, root)).withColumns({"key": unset, "totalpointsredeemed": unset})
    day, until = F.col("t.day"), F.col("s.until")
    made_while_closed = (F.col("t.member") == F.col("s.member")) & (day >= F.col("s.day")) & (until.isNull() | (day < until))
    spec = MergeSpec([], insert_if=F.lit(False), delete_if=F.lit(True), on=made_while_closed)
    lake.write(closed, "trusted", "redemption", spec)
    return lake.read("trusted", "redemption")


# ---- tables in parts --------------------------------------------------------------------------

BUCKETS = 64


def key_bucket(buckets: int = BUCKETS) -> Column:
    """The bucket a redemption is stored in."""
    return F.pmod(F.xxhash64("redemptionid"), F.lit(buckets)).cast("string")


def merge_into_buckets(spark: SparkSession, table: str, changes: DataFrame, buckets: int = BUCKETS) -> list[str]:
    """Merge the latest change of each redemption into a bucketed table; returns the buckets rewritten.

    Only buckets that a change falls in are read and written.
    """
    source = change_merge_source(changes)
    touched = sorted(r.bucket for r in source.select(key_bucket(buckets).alias("bucket")).distinct().collect())
    if touched:
        rows = parts.read(spark, table, touched)
        merged = merge(rows, source, ["redemptionid"], is_newer(), not_delete(), is_delete())
        parts.replace(merged, table, key_bucket(buckets), touched)
    return touched


def merge_bucketed_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """The change set merged into trusted redemptions that are stored in buckets by redemption id."""
    table = f"{new_work_dir(spark, 'merge_bucketed_rewrite')}/redemption"
    parts.append(change_merge_target(T.redemption_feed(spark, root)), table, key_bucket())
    merge_into_buckets(spark, table, T.redemption_changes(spark, root))
    return parts.read(spark, table)


def landing_month() -> Column:
    """The month a line landed in, which the raw redemption table is stored by."""
    return F.date_format("landed_at", "yyyyMM")


def compact_redemptions(spark: SparkSession, table: str) -> DataFrame:
    """Compact the raw redemption table; returns each month's lines and its data files before and after."""
    before = parts.part_files(spark, table)
    parts.compact(spark, table, landing_month(), before)
    after = parts.part_files(spark, table)
    files = spark.createDataFrame(
        [(month, len(before[month]), len(after[month])) for month in before],
        "landing_month string, files_before bigint, files_after bigint",
    )
    lines = parts.read(spark, table).groupBy(landing_month().alias("landing_month")).agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(files, "landing_month").select("landing_month", "lines", "files_before", "files_after")
