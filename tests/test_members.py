"""Member jobs: periods that overlap, reach over months, yearly limits, and the drift of event properties."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakestrata.functions import budget
from lakestrata.operators.intervals import overlapping_pairs
from lakestrata.plans import events as ev
from lakestrata.plans import members as mb
from lakestrata.plans import members_sql as mbs
from lakestrata.plans.redemptions import current_redemptions
from tests.conftest import assert_same_rows, data_root, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_double_enrolment(spark, scale):
    root = data_root(scale)
    assert_same_rows(mb.household_double_enrolment(spark, root), mbs.HOUSEHOLD_DOUBLE_ENROLMENT_SQL, root)


@pytest.mark.parametrize("bin_days", [1, 30, 5000])
def test_each_overlap_once_whatever_the_bins(spark, bin_days):
    """One household with most of the periods, some empty, open, repeated or before 1970."""
    rng, zero = random.Random(bin_days), dt.date(1969, 6, 1)
    rows = []
    for k in range(250):
        start = zero + dt.timedelta(days=rng.randrange(900))
        end = start + dt.timedelta(days=rng.randrange(120)) if rng.random() < 0.9 else None
        rows.append(("big" if rng.random() < 0.8 else f"h{k % 5}", k % 90, start, end))
    periods = spark.createDataFrame(rows + rows[:40], "home string, who long, since date, until date")
    far = dt.date.max
    want = sorted({
        (g, min(a, b), max(a, b), max(s, t), min(u or far, v or far), i, j) for i, (g, a, s, u) in enumerate(rows)
        for j, (h, b, t, v) in enumerate(rows) if g == h and a < b and s < (v or far) and t < (u or far) and s != u and t != v
    })
    distinct = {r: i for i, r in reversed(list(enumerate(rows)))}
    want = sorted(w[:5] for w in want if distinct[rows[w[5]]] == w[5] and distinct[rows[w[6]]] == w[6])
    got = overlapping_pairs(periods, ["home"], "who", "since", "until", bin_days).collect()
    assert sorted((*r[:4], r[4] or far) for r in got) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_over_ranges(spark, scale):
    root = data_root(scale)
    exact = {r[:3]: r[3] for r in duckdb_rows(mbs.MEMBER_REACH_RANGES_SQL, root)}
    got = mb.member_reach_ranges(spark, root)
    files = got.inputFiles()
    assert files and all("member_summaries" in f for f in files)  # the feed is not read again
    rows = {tuple(r)[:3]: r.members for r in got.collect()}
    assert rows.keys() == exact.keys() and all(abs(rows[k] - n) <= max(1, 0.03 * n) for k, n in exact.items())


def test_reach_of_many_members(spark):
    """Counts beyond what a summary keeps exactly."""
    ids = spark.range(600_000)
    month = F.concat(F.lit("20240"), (F.col("id") % 3 + 1).cast("string"), F.lit("05"))
    feed = ids.select(F.lit("7").alias("programid"), month.alias("redeemeddate"), (F.col("id") % 250_000).cast("string").alias("customerid"))
    got = {(r.from_month, r.to_month): r.members for r in mb.reach_ranges(mb.member_summaries(feed)).collect()}
    months = defaultdict(set)
    for i in range(600_000):
        months[i % 3 + 1].add(i % 250_000)
    for (a, b), n in got.items():
        true = len(set.union(*(months[m] for m in range(int(a[-1]), int(b[-1]) + 1))))
        assert abs(n - true) <= 0.03 * true
    assert len(got) == 6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_yearly_limit(spark, scale):
    root = data_root(scale)
    lines = current_redemptions(spark, root).select("key", "member", "day", "points").dropna().collect()
    left, want = defaultdict(lambda: Decimal(30_000)), set()
    for r in sorted(lines, key=lambda r: (r.day, r.key)):
        own = (r.member, r.day.year)
        fits = r.points < 0 or r.points <= left[own]
        left[own] -= r.points if fits else 0
        want.add((*r, fits, left[own]))
    assert {tuple(r) for r in mb.member_budget_use(spark, root).collect()} == want and want


def test_limit_in_a_callers_sql(spark):
    budget.register(spark)
    spark.createDataFrame([("a", 1, 5), ("a", 2, 9), ("a", 3, 4), ("b", 1, 11)], "who string, n int, cost int").createOrReplaceTempView("spent")
    got = spark.sql(
        "SELECT who, n, accepted, remaining FROM within_budget("
        "TABLE(SELECT who, n, CAST(cost AS DECIMAL(38,2)) AS points FROM spent) PARTITION BY who ORDER BY (n), 10)"
    )
    assert sorted(map(tuple, got.collect())) == [("a", 1, True, 5), ("a", 2, False, 5), ("a", 3, True, 1), ("b", 1, False, 10)]


KINDS = {str: "string", bool: "boolean", type(None): "null", int: "number", float: "number", list: "array", dict: "object"}


def plain_drift(events) -> set[tuple]:
    use = defaultdict(list)
    for r in events:
        try:
            props = json.loads(r.props or "")
        except ValueError:
            continue
        if r.ts and isinstance(props, dict):
            for name, value in props.items():
                use[r.ts.strftime("%Y%m"), name, KINDS[type(value)]].append(r.ts)
    return {(*k, len(v), min(v), max(v), not any(o[1:] == k[1:] and o[0] < k[0] for o in use)) for k, v in use.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_property_drift(spark, scale):
    root = data_root(scale)
    want = plain_drift(ev.distinct_events(spark, root).collect())
    assert {tuple(r) for r in ev.event_property_drift(spark, root).collect()} == want and want


def test_properties_of_every_kind(spark):
    props = ['{"a":1,"A b ":null,"d":[1],"e":{"x":1}}', '{"a":"1","big":1e300,"t":true}', "[1]", "{}", '"a"', "bad{", None, '{"":0.5}']
    rows = [(dt.datetime(2024, 1 + k % 3, 2), p) for k, p in enumerate(props * 2)] + [(None, props[0])]
    events = spark.createDataFrame(rows, "ts timestamp, props string")
    assert {tuple(r) for r in ev.property_drift(events).collect()} == plain_drift(events.collect())
