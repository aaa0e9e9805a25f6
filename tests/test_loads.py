"""Load jobs and landing readers: repeat runs, audit columns, manifests, restarts and round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakestrata.functions.parse import csv_field_count
from lakestrata.layers import Lake, MergeSpec
from lakestrata.operators.history import HistoryOrderError
from lakestrata.plans import feed_quality as fq
from lakestrata.plans import loads as L
from lakestrata.plans import redemptions as rd
from lakestrata.sinks import store
from lakestrata.sources import landing
from lakestrata.sources import tables as T
from tests.conftest import data_root


def lake(spark, name):
    base = tempfile.mkdtemp(prefix=f"{name}-")
    return Lake(spark, {k: f"{base}/{k}" for k in ("raw", "trusted", "gold", "quarantine", "history")})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_account_load_twice_gives_the_same_table(spark):
    lk = lake(spark, "acct")
    first = rows(L.account_load(spark, data_root(), lk))
    second = rows(L.account_load(spark, data_root(), lk))
    assert first == second and len(first) == T.account_snapshots(spark, data_root()).count()
    for layer in ("raw", "trusted"):
        listed = [r.path for r in store.read_manifest(spark, lk.path(layer, "account")).collect()]
        assert spark.read.parquet(*listed).count() == len(first)


def test_redemption_load_audit_and_month_columns(spark):
    ts = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    out = L.redemption_load(spark, data_root(), lake(spark, "rl"), load_ts=ts)
    assert out.columns == T.REDEMPTION_COLUMNS + ["createdat", "updatedat", "redeemedyearmonth"]
    bad = out.where(
        (F.col("createdat") != F.col("updatedat"))
        | (F.col("createdat") != F.lit(ts))
        | ~F.col("redeemedyearmonth").eqNullSafe(F.substring("redeemeddate", 1, 6))
    )
    assert bad.count() == 0 and out.count() == T.redemption_feed(spark, data_root()).count()


def test_manifest_reads_back_the_table(spark):
    paths = [r.path for r in L.table_manifest(spark, data_root()).collect()]
    assert len(paths) == len(set(paths)) > 0
    assert spark.read.parquet(*paths).count() == T.redemption_feed(spark, data_root()).count()


def test_incremental_load_survives_a_stop_and_rerun(spark):
    feed = T.redemption_feed(spark, data_root()).select(*T.FEED_COLUMNS)
    table = os.path.join(tempfile.mkdtemp(prefix="inc-"), "raw")
    cut = feed.agg(F.expr("percentile_approx(unix_seconds(landed_at), 0.5)")).first()[0]
    first = feed.where(F.unix_seconds("landed_at") <= cut)
    L.load_new_files(spark, first, table)
    # a run stopped before its commit leaves a version folder without the commit marker
    feed.write.parquet(f"{table}/_v/00000099-append-stopped")
    os.remove(f"{table}/_v/00000099-append-stopped/_SUCCESS")
    assert L.load_new_files(spark, first, table) == 0
    L.load_new_files(spark, feed, table)
    L.load_new_files(spark, feed, table)
    assert rows(store.read(spark, table)) == rows(feed)


def test_email_mask_keeps_no_clear_text(spark):
    out = fq.email_mask(spark, data_root())
    emails = {r.e for r in T.redemption_feed(spark, data_root()).select(F.lower(F.trim("emailaddress")).alias("e")).collect() if r.e}
    for r in out.collect():
        assert r.masked is None or (r.masked not in emails and "***@" in r.masked)


def test_promote_with_merge_and_gold_combine(spark):
    lk = lake(spark, "layers")
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id int, v string, ver int")
    lk.load_raw(base, "t")
    lk.promote("t", "SELECT * FROM t")
    lk.load_raw(spark.createDataFrame([(1, "A", 2), (3, "C", 1)], "id int, v string, ver int"), "t")
    lk.promote("t", "SELECT * FROM t", merge_spec=MergeSpec(["id"], update_if=F.col("s.ver") > F.col("t.ver")))
    assert rows(lk.read("trusted", "t")) == [(1, "A", 2), (2, "b", 1), (3, "C", 1)]
    lk.write(spark.createDataFrame([(1, "x")], "id int, label string"), "trusted", "labels")
    lk.combine(["t", "labels"], "joined", "SELECT t.id, labels.label FROM t JOIN labels USING (id)")
    assert rows(lk.read("gold", "joined")) == [(1, "x")]
    with pytest.raises(ValueError):
        lk.combine(["t", "other/t"], "bad", "SELECT 1")


def test_landing_readers_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # a small pipe-delimited feed file and a headerless CSV file, made up for the test
    with open(os.path.join(folder, "day 1.psv"), "w") as f:
        f.write("customerid|redemptionid|points\n 007|R1|1.50\n|R2|\n8|R3|20\n")
    os.makedirs(os.path.join(folder, "csv"))
    with open(os.path.join(folder, "csv", "e.csv"), "w") as f:
        f.write('1,"a, b",\\"x\nevent_id,ts\n')
    piped = landing.with_source_file(landing.read_delimited_with_header(spark, os.path.join(folder, "day 1.psv")))
    got = rows(piped)
    assert got == rows(spark.createDataFrame(
        [(" 007", "R1", "1.50", "day 1.psv"), (None, "R2", None, "day 1.psv"), ("8", "R3", "20", "day 1.psv")],
        "a string, b string, c string, d string"))
    plain = landing.read_csv_headerless(spark, os.path.join(folder, "csv"))
    assert plain.columns[:3] == ["_c0", "_c1", "_c2"]
    assert [r._c1 for r in plain.collect()] == ["a, b", "ts"]
    inferred = landing.read_with_inference(spark, os.path.join(folder, "day 1.psv"), sep="|")
    assert dict(inferred.dtypes)["points"] == "double"
    with pytest.raises(ValueError):
        landing.rename_positional(piped, ["a", "b"])


def test_scan_infer_types_keeps_values(spark):
    out = L.scan_infer_types(spark, data_root())
    types = dict(out.dtypes)
    assert types["redemptionid"] in ("bigint", "int") and types["categoryname"] == "string"
    assert out.count() == T.redemption_feed(spark, data_root()).count()


def test_history_load_laws(spark):
    hist = L.redemption_history_load(spark, data_root(), lake(spark, "hist"))
    feed = T.redemption_feed(spark, data_root())
    assert hist.count() == feed.where("redemptionid IS NOT NULL").count()
    closed = hist.where("valid_to IS NOT NULL")
    assert closed.where("valid_to <= valid_from").count() == 0
    starts = hist.select("redemptionid", F.col("valid_from").alias("s")).distinct()
    orphan = closed.join(starts, (closed.redemptionid == starts.redemptionid) & (closed.valid_to == starts.s), "left_anti")
    assert orphan.count() == 0
    assert hist.where(F.col("is_current") != F.col("valid_to").isNull()).count() == 0


def test_history_load_applies_new_batches_like_the_one_pass_build(spark):
    feed = T.redemption_feed(spark, data_root())
    times = [r.landed_at for r in feed.select("landed_at").distinct().orderBy(F.col("landed_at").desc()).limit(4).collect()]
    cutoff = times[-1]
    lk = lake(spark, "hist-inc")
    store.overwrite(L.redemption_history(feed.where(F.col("landed_at") <= F.lit(cutoff))), lk.path("history", "redemption"))
    incremental = L.redemption_history_load(spark, data_root(), lk)
    assert rows(incremental) == rows(L.redemption_history(feed))


def test_quarantine_holds_exactly_the_lines_of_failed_files(spark):
    feed = T.redemption_feed(spark, data_root())
    report = fq.feed_control_check(spark, data_root())
    bad = fq.quarantine_failed_files(feed, report)
    failed = {r.file_name for r in report.where("feed = 'redemption' AND status <> 'ok'").collect()}
    want = sum(1 for r in feed.select("source_file").collect() if r.source_file in failed)
    assert bad.count() == want
    assert {r.source_file for r in bad.select("source_file").distinct().collect()} <= failed


def test_source_file_names_keep_plus_signs_and_spaces(spark):
    folder = tempfile.mkdtemp(prefix="names-")
    for name in ("a+b c.psv", "plain.psv"):
        with open(os.path.join(folder, name), "w") as f:
            f.write("x|y\n1|2\n")
    df = landing.with_source_file(landing.read_delimited_with_header(spark, folder))
    assert sorted(r.filename for r in df.collect()) == ["a+b c.psv", "plain.psv"]


def _shorter(spark, name, cut):
    """A landing folder with the given table as it was before ``cut``, a condition on its rows."""
    from lakestrata.session import new_work_dir

    root = new_work_dir(spark, f"earlier-{name}")
    spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").where(cut).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, name, cut, gap", [
    (L.redemption_history_load, "redemption_feed", "landed_at < '2024-03-01'", "landed_at < '2023-06-01' OR landed_at > '2023-09-01'"),
    (L.account_history, "account_snapshots", "snapshot_date < '2024-03-01'", "snapshot_date < '2023-06-01' OR snapshot_date > '2023-09-01'"),
])
def test_later_history_runs(spark, job, name, cut, gap):
    full = data_root("sf0.001")
    lake = L.new_lake(spark, "later-runs")
    first = job(spark, _shorter(spark, name, cut), lake).count()
    updated = _rows(job(spark, full, lake))
    assert 0 < first < len(updated) and updated == _rows(job(spark, full)) == _rows(job(spark, full, lake))
    late = L.new_lake(spark, "late-batch")
    job(spark, _shorter(spark, name, gap), late)
    with pytest.raises(HistoryOrderError):
        job(spark, full, late)


def test_further_line_for_an_applied_batch_is_rejected(spark):
    """A redemption that history holds gets another line under a landing time already applied."""
    lake, folder = L.new_lake(spark, "further-line"), L.new_lake(spark, "further-line-feed").path("raw", "")
    one = T.redemption_feed(spark, data_root("sf0.001")).where("redemptionid IS NOT NULL").limit(1).checkpoint()
    one.write.parquet(f"{folder}/a/redemption_feed.parquet")
    one.union(one.withColumn("quantity", F.lit("77"))).write.parquet(f"{folder}/b/redemption_feed.parquet")
    assert L.redemption_history_load(spark, f"{folder}/a", lake).count() == 1
    with pytest.raises(HistoryOrderError):
        L.redemption_history_load(spark, f"{folder}/b", lake)
    assert lake.read("history", "redemption").count() == 1


def test_good_and_quarantined_lines_are_all_lines(spark):
    root = data_root("sf0.001")
    lake = L.new_lake(spark, "split")
    L.event_line_quarantine(spark, root, lake)
    both = lake.read("quarantine", "event_lines").drop("fields", "reason").unionByName(lake.read("trusted", "event_lines"))
    assert _rows(both) == _rows(spark.read.parquet(f"{root}/event_lines.parquet"))
    fq.date_quality_quarantine(spark, root, lake)
    both = lake.read("quarantine", "redemption_dates").drop("reason").unionByName(lake.read("trusted", "redemption"))
    assert _rows(both) == _rows(spark.read.parquet(f"{root}/redemption_feed.parquet").select(*both.columns))
    assert "@" in str(spark.read.parquet(f"{root}/redemption_feed.parquet").select("emailaddress").dropna().first())
    stored = fq.email_mask(spark, root, lake)
    assert stored.columns == ["redemptionid", "masked", "email_hash"]


def test_very_long_quoted_field_is_counted(spark):
    line = '1,2,"' + "a\\\"," * 50_000 + '",4'
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_field_count("line")).first()[0] == 4


def test_long_ids_stay_apart_under_inference(spark):
    from lakestrata.session import new_work_dir
    from lakestrata.sources.landing import read_with_inference

    path = new_work_dir(spark, "inference")
    ids = ["12345678901234567890", "12345678901234567891"]
    spark.createDataFrame([(i,) for i in ids], "id string").write.option("header", True).csv(path)
    assert sorted(str(r.id) for r in read_with_inference(spark, path).collect()) == ids


def test_member_months_count_everything_once(spark):
    from lakestrata.plans.events import distinct_events
    from lakestrata.plans.redemptions import current_redemptions
    from lakestrata.plans.settlement import gold_member_month

    root = data_root()
    got = gold_member_month(spark, root)
    total = got.agg(F.sum("redemptions"), F.sum("events"), F.count("tier"), F.count("*")).first()
    known = current_redemptions(spark, root).where("member IS NOT NULL AND day IS NOT NULL").count()
    events = distinct_events(spark, root).where("customer_id IS NOT NULL AND ts IS NOT NULL").count()
    assert (total[0], total[1]) == (known, events) and 0 < total[2] < total[3]
    assert got.select("member", "month").distinct().count() == total[3]


def test_member_months_carry_the_tier_of_the_month_end(spark):
    from lakestrata.plans.settlement import gold_member_month

    root = data_root("odd")
    states: dict[int, list] = {}
    for a in T.account_snapshots(spark, root).dropna(subset=["customer_id", "snapshot_date", "updated_at"]).collect():
        states.setdefault(a.customer_id, []).append((a.snapshot_date, a.updated_at, a.tier is not None, (a.tier or "").strip()))
    rows = gold_member_month(spark, root).select("member", "month", "tier").collect()
    for member, month, tier in rows:
        known = [s for s in states.get(member, []) if s[0].strftime("%Y%m") <= month]
        assert tier == (max(known)[3] if known and max(known)[2] else None)
    assert len({r.tier for r in rows}) > 3


def test_merge_needs_a_table(spark):
    with pytest.raises(FileNotFoundError):
        lake(spark, "none").write(spark.range(1), "gold", "t", MergeSpec(["id"]))


def test_sample_holds_every_program(spark):
    from lakestrata.plans.redemptions import current_redemptions, stratified_sample_program

    programs = current_redemptions(spark, data_root()).select(F.trim("programid")).distinct().count()
    sample = stratified_sample_program(spark, data_root())
    assert sample.select("program").distinct().count() == programs
    assert sample.count() < 0.03 * current_redemptions(spark, data_root()).count()


def test_refreshing_gold_months_ranks_the_wide_lines_once(spark, monkeypatch):
    ranked, rank = [], L.current_lines
    for module in (L, rd):
        monkeypatch.setattr(module, "current_lines", lambda feed, per=None: (ranked.append(per), rank(feed, per))[1])
    got = L.gold_program_month_incremental(spark, data_root()).collect()
    assert len(ranked) == 1
    want = L.gold_program_month(spark, data_root()).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_loading_new_files_does_not_shuffle_their_lines(spark, monkeypatch):
    plans, append, limit = [], store.append, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(store, "append", lambda df, t: (plans.append(df._jdf.queryExecution().executedPlan().toString()), append(df, t))[1])
    row = {c: "x" for c in T.REDEMPTION_COLUMNS} | {"landed_at": dt.datetime(2024, 1, 1)}
    table = f"{tempfile.mkdtemp(prefix='new-files-')}/redemption"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for files in (["a"], ["a", "b"]):
            landed = spark.createDataFrame([row | {"source_file": f} for f in files]).select(*T.FEED_COLUMNS)
            assert L.load_new_files(spark, landed, table) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert store.read(spark, table).count() == 2 and "SortMergeJoin" not in plans[1]


def test_exported_text_is_cut_into_files_that_one_task_can_read(spark, monkeypatch):
    monkeypatch.setattr(L, "EXPORT_LINES", 1000)
    read = L.scan_infer_types(spark, data_root())
    assert len(read.inputFiles()) >= read.count() / 1000 > 1
