"""The lake's load jobs: raw and trusted loads, merges, history, appends and manifests.

Every job here writes tables.  They write under a fresh folder of the shared
work area (``spark.checkpoint.dir``), or under a caller's lake roots, and
return the written table read back, so the returned DataFrame stays valid
after the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.events import raw_fields, split_lines, typed_events
from lakestrata.functions.parse import as_bigint, as_day, as_decimal, as_int, csv_field_count, year_month_prefix
from lakestrata.operators.current import current_lines
from lakestrata.layers import Lake, MergeSpec
from lakestrata.operators import history as H
from lakestrata.operators.merge import merge
from lakestrata.plans.redemptions import gold_program_month_frame, program_month_fields, totals_of_current
from lakestrata.session import new_work_dir
from lakestrata.sinks import store
from lakestrata.sources import tables as T
from lakestrata.sources.landing import read_with_inference


def new_lake(spark: SparkSession, name: str) -> Lake:
    """A lake with raw, trusted, gold and quarantine layers under a fresh work folder."""
    base = new_work_dir(spark, name)
    return Lake(spark, {layer: f"{base}/{layer}" for layer in ("raw", "trusted", "gold", "quarantine", "history")})


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# ---- raw -> trusted loads ---------------------------------------------------------------------


def account_load(spark: SparkSession, root: str, lake: Lake | None = None, sql: str | None = None) -> DataFrame:
    """Parquet account feed -> raw (chosen columns) -> trusted through the caller's SQL, both by overwrite."""
    lake = lake or new_lake(spark, "account_load")
    lake.load_raw(T.account_snapshots(spark, root), "account", T.ACCOUNT_COLUMNS)
    lake.promote("account", sql or "SELECT * FROM account")
    return lake.read("trusted", "account")


def event_line_files(lines: DataFrame) -> DataFrame:
    """Event lines as positional text columns ``_c0`` .. ``_c5``, one row per physical line."""
    return split_lines(lines, "line")


def events_load(spark: SparkSession, root: str, lake: Lake | None = None, sql: str | None = None) -> DataFrame:
    """Headerless comma-separated events -> raw positional text columns -> trusted by overwrite."""
    lake = lake or new_lake(spark, "events_load")
    lake.load_raw(event_line_files(T.event_lines(spark, root)), "events", [f"_c{i}" for i in range(6)])
    lake.promote("events", sql or "SELECT _c0, _c1, _c2, _c3, _c4, _c5 FROM events")
    return lake.read("trusted", "events")


def events_silver(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Raw events typed: header and malformed lines dropped, fields cast, type normalised, props unescaped."""
    lake = lake or new_lake(spark, "events_silver")
    lake.load_raw(event_line_files(T.event_lines(spark, root)), "events")
    lake.write(typed_events(lake.read("raw", "events")), "trusted", "events_typed")
    return lake.read("trusted", "events_typed")


def with_audit_columns(df: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Add ``createdat`` and ``updatedat`` (the run's one load time) and the month key ``redeemedyearmonth``."""
    ts = F.lit(load_ts).cast("timestamp")
    return df.withColumns(
        {"createdat": ts, "updatedat": ts, "redeemedyearmonth": year_month_prefix("redeemeddate")}
    )


def redemption_load(
    spark: SparkSession, root: str, lake: Lake | None = None, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Pipe-delimited redemption feed -> raw unchanged -> trusted with audit and month columns."""
    lake = lake or new_lake(spark, "redemption_load")
    load_ts = load_ts or utc_now()
    lake.load_raw(T.redemption_feed(spark, root), "redemption", T.REDEMPTION_COLUMNS)
    lake.write(with_audit_columns(lake.read("raw", "redemption"), load_ts), "trusted", "redemption")
    return lake.read("trusted", "redemption")


def typed_current_lines(feed: DataFrame) -> DataFrame:
    """Current line per redemption with its fields typed, ready for reporting."""
    cur = current_lines(feed)
    day = as_day("redeemeddate")
    return cur.select(
        "key",
        as_bigint("customerid").alias("member"),
        as_int("programid").alias("program_id"),
        as_bigint("rewardmatrixitemid").alias("item_id"),
        as_int("categoryhierarchyid").alias("category_node_id"),
        F.lower(F.trim("categoryname")).alias("category"),
        as_int("quantity").alias("quantity"),
        as_decimal("totalpointsredeemed").alias("points"),
        as_decimal("cashbackamount").alias("cashback"),
        day.alias("redeemed_day"),
        as_day("cashbacksentdate").alias("cashback_sent_day"),
        F.upper(F.trim("redemptionsourcecode")).alias("channel"),
        "source_file",
        "landed_at",
        F.coalesce(F.date_format(day, "yyyyMM"), F.lit("unknown")).alias("redeemed_month"),
    )


def trusted_current_redemptions(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the trusted table of current redemptions, typed and partitioned by redeemed month.

    Reports that filter on a month then read only that month's folders.
    """
    lake = lake or new_lake(spark, "trusted_current_redemptions")
    path = lake.path("trusted", "redemption_current")
    # rebalancing gathers each month's lines in few files and splits months that are too large for one task
    lines = typed_current_lines(T.redemption_feed(spark, root)).hint("rebalance", "redeemed_month")
    store.overwrite(lines, path, partition_by=["redeemed_month"])
    # Spark reads folder names that are all digits as numbers
    return store.read(spark, path).withColumn("redeemed_month", F.col("redeemed_month").cast("string"))


def table_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The published list of live data files of the trusted redemption table after its load."""
    lake = new_lake(spark, "table_manifest")
    redemption_load(spark, root, lake)
    return store.read_manifest(spark, lake.path("trusted", "redemption"))


def batch_single_file(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed redemption batch written as a table of exactly one data file."""
    feed = T.redemption_feed(spark, root)
    latest = feed.agg(F.max("landed_at")).first()[0]
    batch = feed.where(F.col("landed_at") == F.lit(latest)).select(*T.REDEMPTION_COLUMNS, "source_file")
    path = f"{new_work_dir(spark, 'batch_single_file')}/latest_batch"
    store.overwrite(batch, path, files=1)
    return store.read(spark, path)


def changes_append(spark: SparkSession, root: str) -> DataFrame:
    """Change records appended as daily batches (UTC date of ``changed_at``) to one raw table, duplicates kept."""
    path = f"{new_work_dir(spark, 'changes_append')}/redemption_changes"
    changes = T.redemption_changes(spark, root).select(*T.CHANGE_COLUMNS)
    store.append_batches(changes.withColumn("change_day", F.to_date("changed_at")), path, "change_day")
    return store.read(spark, path)


# ---- quarantine -------------------------------------------------------------------------------


def event_line_reasons(lines: DataFrame) -> DataFrame:
    """Each event line with its field count and why it is bad (header, short, long), NULL when good."""
    n = csv_field_count("line")
    first = raw_fields("line")["_c0"]
    reason = F.when(first == "event_id", "header").when(n < 6, "short").when(n > 6, "long")
    return lines.withColumns({"fields": n, "reason": reason})


def event_line_quarantine(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Event lines that are headers or have the wrong number of fields, written to quarantine; good lines pass on."""
    lake = lake or new_lake(spark, "event_line_quarantine")
    tagged = event_line_reasons(T.event_lines(spark, root))
    lake.write(tagged.where(F.col("reason").isNotNull()), "quarantine", "event_lines")
    lake.write(tagged.where(F.col("reason").isNull()).drop("fields", "reason"), "trusted", "event_lines")
    return lake.read("quarantine", "event_lines").select("file_name", "line_no", "fields", "reason")


# ---- history ----------------------------------------------------------------------------------

HISTORY_COLUMNS = T.REDEMPTION_COLUMNS + [
    "created_at", "valid_from", "valid_to", "is_current", "redeemed_year_month", "filename",
]


def _history_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("redemptionid").isNotNull()).select(
        *T.REDEMPTION_COLUMNS,
        F.col("landed_at").alias("created_at"),
        year_month_prefix("redeemeddate").alias("redeemed_year_month"),
        F.col("source_file").alias("filename"),
        "landed_at",
    )


def redemption_history(feed: DataFrame) -> DataFrame:
    """Type-2 history of every redemption line, batches (landing times) applied in order; lazy, not written."""
    hist = H.history_of_batches(_history_rows(feed), "redemptionid", "landed_at")
    return hist.select(*HISTORY_COLUMNS)


def redemption_history_load(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Keep the redemption history table up to date with the landed batches.

    Lines without a redemption id go to quarantine.  When no history exists it
    is seeded from every landed batch; otherwise all newer batches are applied in
    one pass, and a batch that arrives after a later one was applied is rejected.
    The latest batch is also written as its own table, and every written table
    gets a manifest.
    """
    lake = lake or new_lake(spark, "redemption_history_load")
    feed = T.redemption_feed(spark, root)
    lake.write(feed.where(F.col("redemptionid").isNull()), "quarantine", "redemption")
    latest = feed.agg(F.max("landed_at")).first()[0]
    _bring_up_to_date(lake, "redemption", _history_rows(feed), "redemptionid", "landed_at", HISTORY_COLUMNS)
    last = _history_rows(feed.where(F.col("landed_at") == F.lit(latest))).drop("landed_at")
    lake.write(last, "history", "redemption_latest_batch")
    return lake.read("history", "redemption")


def _bring_up_to_date(lake: Lake, table: str, rows: DataFrame, key: str, batch_col: str, columns: list[str]) -> None:
    """Seed a history table, or apply all batches later than those it holds in one pass.

    Batches that were applied before may be given again, but only as they were: a batch that is not later than the
    latest applied one and holds other numbers of lines per key raises ``HistoryOrderError``.
    """
    if not lake.exists("history", table):
        lake.write(H.history_of_batches(rows, key, batch_col).select(*columns), "history", table)
        return
    held = lake.read("history", table)
    applied = F.lit(held.agg(F.max("valid_from")).first()[0])
    known = held.groupBy(F.col(key), F.col("valid_from").alias(batch_col)).count()
    given = rows.where(F.col(batch_col) <= applied).groupBy(key, batch_col).count()
    late = given.join(known, [key, batch_col, "count"], "left_anti").select(batch_col).first()
    if late:
        raise H.HistoryOrderError(f"batch time {late[0]} is not later than the latest applied one")
    pending = rows.where(F.col(batch_col) > applied)
    if not pending.isEmpty():
        lake.write(H.apply_batches(held, pending, key, batch_col), "history", table)


def redemption_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Live versions of the redemption history."""
    hist = redemption_history(T.redemption_feed(spark, root))
    return H.current_versions(hist).select("redemptionid", "customerid", "totalpointsredeemed", "valid_from", "filename")


AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def history_as_of(spark: SparkSession, root: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """Redemption versions that were live at ``instant``."""
    hist = redemption_history(T.redemption_feed(spark, root))
    return H.as_of(hist, F.lit(instant).cast("timestamp")).select(
        "redemptionid", "totalpointsredeemed", "valid_from", "valid_to"
    )


ACCOUNT_HISTORY_COLUMNS = ["customer_id", "tier", "status", "email", "householdid", "program_id", "points_balance"]


def account_history(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Type-2 history of accounts, one version per delivered account state, batches by snapshot date."""
    lake = lake or new_lake(spark, "account_history")
    rows = T.account_snapshots(spark, root).distinct()
    columns = [*ACCOUNT_HISTORY_COLUMNS, "valid_from", "valid_to", "is_current"]
    _bring_up_to_date(lake, "account", rows, "customer_id", "snapshot_date", columns)
    return lake.read("history", "account")


# ---- merges -----------------------------------------------------------------------------------

CHANGE_TARGET_COLUMNS = ["redemptionid", "totalpointsredeemed", "cashbackamount", "postingdate", "updated_at"]


def change_merge_target(feed: DataFrame) -> DataFrame:
    """Trusted redemption rows a change set applies to: one per feed line with a redemption id."""
    return feed.where(F.col("redemptionid").isNotNull()).select(
        "redemptionid", "totalpointsredeemed", "cashbackamount", "postingdate", F.col("landed_at").alias("updated_at")
    )


def change_merge_source(changes: DataFrame) -> DataFrame:
    """Latest change per redemption id (highest sequence, then time, id and content), op normalised."""
    order = ["change_seq", "changed_at", "change_id", *[c for c in T.CHANGE_COLUMNS if c not in ("change_seq", "changed_at", "change_id")]]
    w = Window.partitionBy("redemptionid").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    latest = changes.where(F.col("redemptionid").isNotNull()).withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return latest.select(
        "redemptionid", "totalpointsredeemed", "cashbackamount", "postingdate",
        F.col("changed_at").alias("updated_at"), F.upper(F.trim("op")).alias("op"),
    )


def is_delete():
    """The change is a cancellation (source alias ``s``)."""
    return F.col("s.op") == "D"


def not_delete():
    """The change is not a cancellation; a NULL op is neither."""
    return F.col("s.op") != "D"


def is_newer():
    """The change is later than the target row (aliases ``s`` and ``t``)."""
    return F.col("s.updated_at") > F.col("t.updated_at")


def _merge_job(spark: SparkSession, root: str, name: str, spec: MergeSpec) -> DataFrame:
    lake = new_lake(spark, name)
    lake.write(change_merge_target(T.redemption_feed(spark, root)), "trusted", "redemption")
    lake.write(change_merge_source(T.redemption_changes(spark, root)), "trusted", "redemption", spec)
    return lake.read("trusted", "redemption")


def redemption_change_merge(spark: SparkSession, root: str) -> DataFrame:
    """Change set merged into trusted redemptions: delete cancellations, update if newer, insert non-cancellations."""
    return _merge_job(spark, root, "redemption_change_merge", MergeSpec(["redemptionid"], is_newer(), not_delete(), is_delete()))


def merge_upsert_plain(spark: SparkSession, root: str) -> DataFrame:
    """Change set upserted: every match replaced, every unmatched change inserted."""
    return _merge_job(spark, root, "merge_upsert_plain", MergeSpec(["redemptionid"]))


def merge_update_if_newer(spark: SparkSession, root: str) -> DataFrame:
    """Change set merged, replacing a match only when the change is newer."""
    return _merge_job(spark, root, "merge_update_if_newer", MergeSpec(["redemptionid"], update_if=is_newer()))


def merge_insert_unless_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Change set merged, inserting unmatched changes only when they are not cancellations."""
    return _merge_job(spark, root, "merge_insert_unless_cancelled", MergeSpec(["redemptionid"], insert_if=not_delete()))


def merge_delete_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Change set merged, deleting matched cancellations and updating the rest."""
    return _merge_job(spark, root, "merge_delete_cancelled", MergeSpec(["redemptionid"], delete_if=is_delete()))


def apply_changes(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """The merge itself, without storage: useful for previews and tests."""
    return merge(target, source, spec.keys, spec.update_if, spec.insert_if, spec.delete_if)


# ---- gold -------------------------------------------------------------------------------------


def gold_program_month(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Gold table of redemptions, members, points and point value per program and month, by overwrite."""
    lake = lake or new_lake(spark, "gold_program_month")
    lake.write(gold_program_month_frame(spark, root), "gold", "program_month")
    return lake.read("gold", "program_month")


def redemption_states(feed: DataFrame, landed_after) -> DataFrame:
    """Each redemption's current line among those landed up to ``landed_after`` and among later ones (``fresh``).

    Only the fields of program-month totals are kept, so the wide feed lines are shuffled once for both.
    """
    tagged = feed.withColumn("fresh", F.col("landed_at") > F.lit(landed_after))
    return current_lines(tagged, "fresh").select("key", "fresh", *program_month_fields())


def _store_states(lake: Lake, feed: DataFrame, landed_after) -> DataFrame:
    lake.write(redemption_states(feed, landed_after), "trusted", "redemption_state")
    return lake.read("trusted", "redemption_state")


def refresh_gold_program_month(spark: SparkSession, root: str, lake: Lake, landed_after, states: DataFrame | None = None) -> str:
    """Bring the program-month gold table up to date with lines landed after ``landed_after``.

    Only groups that can have changed are recomputed: the groups of the
    affected redemptions' current lines before and after the new landings.
    The recomputed groups are merged into the gold table (update and insert),
    and affected groups left without lines are deleted.  ``states`` is what
    ``redemption_states`` returns, if the caller has stored it already.
    """
    if states is None:
        states = _store_states(lake, T.redemption_feed(spark, root), landed_after)
    touched = states.where("fresh").select("key")
    before = states.where("NOT fresh")
    changed = states.where("fresh").unionByName(before.join(touched, "key", "left_semi"))
    affected = changed.select(F.col("pid").alias("program_id"), "month").dropna().distinct()
    current = states.where("fresh").unionByName(before.join(touched, "key", "left_anti"))
    in_groups = current.join(affected.withColumnRenamed("program_id", "pid"), ["pid", "month"], "left_semi")
    fresh = totals_of_current(in_groups, T.programs(spark, root))
    emptied = affected.join(fresh, ["program_id", "month"], "left_anti")
    gold_cols = fresh.columns
    source = fresh.withColumn("op", F.lit("U")).unionByName(
        emptied.select(
            *[F.col(c) if c in ("program_id", "month") else F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in gold_cols],
            F.lit("D").alias("op"),
        )
    )
    spec = MergeSpec(["program_id", "month"], insert_if=F.col("s.op") != "D", delete_if=F.col("s.op") == "D")
    return lake.write(source, "gold", "program_month", merge_spec=spec)


def gold_program_month_incremental(spark: SparkSession, root: str, lookback_days: int = 30) -> DataFrame:
    """Gold program-month table built from older landings, then refreshed with the last ``lookback_days`` of landings."""
    lake = new_lake(spark, "gold_program_month_incremental")
    feed = T.redemption_feed(spark, root)
    latest = feed.agg(F.max("landed_at")).first()[0]
    cutoff = latest - dt.timedelta(days=lookback_days)
    states = _store_states(lake, feed, cutoff)
    lake.write(totals_of_current(states.where("NOT fresh"), T.programs(spark, root)), "gold", "program_month")
    refresh_gold_program_month(spark, root, lake, cutoff, states)
    return lake.read("gold", "program_month")


# ---- incremental loads ------------------------------------------------------------------------


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """Names of the landing files already in a raw table (its durable load record)."""
    if not store.table_exists(spark, table):
        return spark.createDataFrame([], "source_file string")
    return store.read(spark, table).select("source_file").distinct()


def load_new_files(spark: SparkSession, landed: DataFrame, table: str) -> int:
    """Append the lines of files not yet in the raw table; returns how many files were added.

    The load record is the table itself: a file counts as loaded once an
    append holding its lines has committed, so a run that stops before its
    commit leaves nothing behind and the next run loads the file again.
    """
    # one row per file, so the lines themselves need no shuffle
    new = landed.join(F.broadcast(loaded_files(spark, table)), "source_file", "left_anti")
    n_files = new.select("source_file").distinct().count()
    if n_files:
        store.append(new.select(*T.FEED_COLUMNS), table)
    return n_files


def redemption_incremental_load(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Raw redemption table grown by repeated runs, each appending only files landed since the last one.

    The runs see the files landed up to evenly spaced cut-off times, then all
    files; one run is repeated to show a re-run adds nothing.
    """
    table = f"{new_work_dir(spark, 'redemption_incremental_load')}/redemption"
    feed = T.redemption_feed(spark, root).select(*T.FEED_COLUMNS)
    lo, hi = feed.agg(F.min("landed_at"), F.max("landed_at")).first()
    cutoffs = [lo + (hi - lo) * (i + 1) / runs for i in range(runs)]
    for cut in cutoffs + [hi]:
        load_new_files(spark, feed.where(F.col("landed_at") <= F.lit(cut)), table)
    return store.read(spark, table)


# ---- schema inference -------------------------------------------------------------------------

#: Lines in one exported text file, which one task reads whole because values may hold line breaks.
EXPORT_LINES = 200_000


def scan_infer_types(spark: SparkSession, root: str) -> DataFrame:
    """The redemption feed, exported as delimited text with a header, read with the types that its values imply."""
    path = f"{new_work_dir(spark, 'scan_infer_types')}/redemption"
    text = dict(sep="|", header=True, escape='"', quoteAll=True, emptyValue="", nullValue=None)
    feed = T.redemption_feed(spark, root).select(*T.REDEMPTION_COLUMNS, *T.LINEAGE_COLUMNS)
    feed.write.option("maxRecordsPerFile", EXPORT_LINES).options(**{k: v for k, v in text.items() if v is not None}).csv(path)
    return read_with_inference(spark, path, sep="|", escape='"', multiLine=True)
