"""Operators against brute-force versions: components, hierarchy, running totals, as-of join, sketches."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakestrata.operators.components import min_label_components
from lakestrata.operators.joins import asof_join
from lakestrata.operators.running import running_total
from lakestrata.plans import feed_quality as fq
from lakestrata.plans import redemptions as rd
from lakestrata.sources import tables as T
from tests.conftest import data_root


def test_components_match_union_find(spark):
    snaps = T.account_snapshots(spark, data_root()).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in snaps:
        find(("c", r.customer_id))
        for ident in (
            ("e", (r.email or "").strip().lower()),
            ("b", (r.bankcustomernumber or "").strip()),
        ):
            if ident[1]:
                if ident in owner:
                    union(("c", r.customer_id), ("c", owner[ident]))
                else:
                    owner[ident] = r.customer_id
    groups = {}
    for r in snaps:
        groups.setdefault(find(("c", r.customer_id)), set()).add(r.customer_id)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.customer_id: (r.group_id, r.group_size) for r in fq.household_components(spark, data_root()).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    edges = spark.createDataFrame([(i, f"x{i}") for i in range(1, 30)] + [(i + 1, f"x{i}") for i in range(1, 29)], "node bigint, ident string")
    nodes = spark.range(1, 32).withColumnRenamed("id", "node")
    got = {r.node: r.group_id for r in min_label_components(edges, nodes).collect()}
    assert all(got[i] == 1 for i in range(1, 30)) and got[30] == 30 and got[31] == 31


def test_component_labels_are_not_sent_through_the_driver(spark):
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "node long, ident string")
    groups = min_label_components(edges, edges.select("node"))
    assert sorted(map(tuple, groups.collect())) == [(1, 1), (2, 1), (3, 3)]
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_running_total_with_a_hot_group(spark):
    random.seed(3)
    rows = [(0 if random.random() < 0.4 else random.randint(1, 50), i, float(random.randint(-5, 20))) for i in range(4000)]
    df = spark.createDataFrame(rows, "g int, k int, v double")
    got = {r.k: r.running for r in running_total(df, "g", ["k"], "v", partitions=7).collect()}
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.k: r.running for r in df.withColumn("running", F.sum("v").over(w)).collect()}
    assert got == want


def test_asof_join_picks_the_latest_state_on_or_before(spark):
    left = spark.createDataFrame(
        [("a", 1, dt.date(2024, 1, 10)), ("b", 1, dt.date(2023, 12, 1)), ("c", 2, dt.date(2024, 1, 10))],
        "key string, member int, day date",
    )
    right = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "Gold"), (1, dt.date(2024, 1, 10), "Silver"), (1, dt.date(2024, 2, 1), "Basic")],
        "customer_id int, snapshot_date date, tier string",
    )
    got = {r.key: r.tier for r in asof_join(left, right, "member", "customer_id", "day", "snapshot_date", ["tier"]).collect()}
    assert got == {"a": "Silver", "b": None, "c": None}


def test_approx_distinct_members_bounds(spark):
    root = data_root()
    got = {(r.program, r.month): r.members for r in fq.approx_distinct_members(spark, root).collect()}
    feed = T.redemption_feed(spark, root)
    exact = feed.select(
        F.trim("programid").alias("program"), F.substring(F.trim("redeemeddate"), 1, 6).alias("month"), F.trim("customerid").alias("m")
    ).where("m IS NOT NULL").groupBy("program", "month").agg(F.countDistinct("m").alias("n"))
    want = {(r.program, r.month): r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark):
    root = data_root()
    cur = rd.current_redemptions(spark, root).select(F.lower(F.trim("categoryname")).alias("c"), F.col("points").cast("double").alias("p"))
    values = {}
    for r in cur.where("p IS NOT NULL").collect():
        values.setdefault(r.c, []).append(r.p)
    for r in rd.approx_points_quantiles(spark, root).collect():
        vs = sorted(values[r.category])
        assert r.lines == len(vs)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * len(vs)
            assert lo - 0.01 * len(vs) <= target <= hi + 0.01 * len(vs)


def test_heavy_hitters_cover_every_item_above_one_percent(spark):
    root = data_root()
    items = [r.i for r in rd.current_redemptions(spark, root).select(F.trim("rewardmatrixitemid").alias("i")).collect() if r.i is not None]
    n = len(items)
    counts = {}
    for i in items:
        counts[i] = counts.get(i, 0) + 1
    got = {r.item: r["count"] for r in rd.heavy_hitter_items(spark, root).collect()}
    assert {i for i, c in counts.items() if c > 0.01 * n} <= set(got)
    for i, c in got.items():
        assert counts[i] > 0.009 * n and counts[i] <= c <= counts[i] + 0.001 * n


def test_stratified_sample_is_stable_and_near_one_percent(spark):
    root = data_root()
    a = rd.stratified_sample_program(spark, root)
    keys = sorted(r.key for r in a.collect())
    assert keys == sorted(r.key for r in rd.stratified_sample_program(spark, root).collect())
    total = rd.current_redemptions(spark, root).count()
    assert abs(len(keys) - 0.01 * total) < 4 * math.sqrt(0.01 * total) + 1


def test_sessions_with_a_hot_member_match_a_sequential_scan(spark):
    from lakestrata.operators.sessions import session_starts

    random.seed(5)
    base = dt.datetime(2024, 1, 1)
    rows, t = [], {}
    for i in range(3000):
        g = 0 if random.random() < 0.5 else random.randint(1, 20)
        t[g] = t.get(g, base) + dt.timedelta(minutes=random.choice([1, 5, 29, 30, 31, 90]))
        rows.append((g, i, t[g]))
    df = spark.createDataFrame(rows, "g int, id int, ts timestamp")
    got = {r.id: r.session_start for r in session_starts(df, "g", "ts", "id", 1800, partitions=9).collect()}
    want, last = {}, {}
    for g, i, ts in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        prev = last.get(g)
        start = ts if prev is None or ts - prev[0] > dt.timedelta(minutes=30) else prev[1]
        last[g] = (ts, start)
        want[i] = start
    assert got == want
