"""Clustered layouts, comparison of copies, rewards that none beats, and frequent event paths."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakestrata.operators.skyline import skyline
from lakestrata.plans import events as ev
from lakestrata.plans import redemptions as rd
from lakestrata.plans import redemptions_sql as rds
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_filter_alone_skips_most_files(spark, scale):
    stored = rd.redemption_clustered_layout(spark, data_root(scale)).collect()
    given = rd.current_redemptions(spark, data_root(scale)).select("key", "member", "day", "totalpointsredeemed").collect()
    assert sorted(map(str, (tuple(r)[:4] for r in stored))) == sorted(map(str, map(tuple, given)))
    files = defaultdict(list)
    for r in stored:
        files[r.data_file].append(r)
    assert len(files) >= 64 and max(map(len, files.values())) <= len(stored) / 10
    for c in ("member", "day"):
        spans = [(min(v), max(v)) for rows in files.values() if (v := [r[c] for r in rows if r[c] is not None])]
        values = {r[c] for r in stored if r[c] is not None}
        assert sum(a <= v <= b for v in values for a, b in spans) / len(values) <= len(files) / 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reward_skyline(spark, scale):
    assert_same_rows(rd.reward_skyline(spark, data_root(scale)), rds.REWARD_SKYLINE_SQL, data_root(scale))


def test_skyline_where_most_rows_stay(spark):
    rng = random.Random(2)
    rows = [(i, x := rng.randrange(900), 900 - x + rng.randrange(3), rng.randrange(4)) for i in range(3000)]
    beats = lambda p, q: p[1] <= q[1] and p[2] <= q[2] and p[3] >= q[3] and p[1:] != q[1:]
    want = sorted(q for q in rows if not any(beats(p, q) for p in rows))
    got = skyline(spark.createDataFrame(rows, "i int, x int, y int, z int"), low=["x", "y"], high=["z"])
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def contains(history: list[str], path: tuple[str, ...]) -> bool:
    rest = iter(history)
    return all(step in rest for step in path)


def plain_paths(histories: list[list[str]], share: float) -> set[tuple]:
    kinds, out, level = sorted({t for h in histories for t in h}), set(), [()]
    while level:
        grown = [(*p, k) for p, k in itertools.product(level, kinds)]
        counts = {p: sum(contains(h, p) for h in histories) for p in grown}
        level = [p for p in grown if counts[p] >= share * len(histories)]
        out |= {(" > ".join(p), len(p), counts[p], counts[p] / len(histories)) for p in level}
    return out


def test_frequent_paths(spark):
    rng = random.Random(6)
    histories = [[rng.choice("abcd") for _ in range(rng.randrange(1, 9))] for _ in range(100)] + [["a"] * 30]
    frame = spark.createDataFrame([(h,) for h in histories], "types array<string>")
    for share in (0.05, 0.2, 0.5):
        assert {tuple(r) for r in ev.frequent_paths(frame, share).collect()} == plain_paths(histories, share)


def test_frequent_event_paths(spark):
    root = data_root("sf0.001")
    events = ev.distinct_events(spark, root).where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull()).collect()
    histories = defaultdict(list)
    for r in sorted(events, key=lambda r: (r.ts, r.event_id)):
        if r.event_type is not None:
            histories[r.customer_id].append(r.event_type)
    want = plain_paths(list(histories.values()), 0.05)
    assert {tuple(r) for r in ev.frequent_event_paths(spark, root).collect()} == want and want
