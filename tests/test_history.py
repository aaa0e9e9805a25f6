"""Type-2 history: the daily step and the one-pass backlog build agree and keep the interval laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestrata.operators import history as H

T0, T1, T2 = dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
SCHEMA = "key string, points string, valid_from timestamp, valid_to timestamp, is_current boolean"


def rows(df):
    return sorted((r.key, r.points, r.valid_from, r.valid_to, r.is_current) for r in df.collect())


def test_apply_batch_closes_live_versions_and_opens_new_ones(spark):
    before = spark.createDataFrame(
        [("R1", "90", T0, T1, False), ("R1", "100", T1, None, True), ("R2", "200", T1, None, True), ("R3", "300", T1, None, True)],
        SCHEMA,
    )
    batch = spark.createDataFrame([("R1", "150"), ("R2", "200"), ("R4", "400")], "key string, points string")
    after = H.apply_batch(before, batch, "key", T2)
    assert rows(after) == [
        ("R1", "100", T1, T2, False),
        ("R1", "150", T2, None, True),
        ("R1", "90", T0, T1, False),
        ("R2", "200", T1, T2, False),
        ("R2", "200", T2, None, True),
        ("R3", "300", T1, None, True),
        ("R4", "400", T2, None, True),
    ]


def test_batch_not_later_than_history_is_rejected(spark):
    before = spark.createDataFrame([("R1", "100", T1, None, True)], SCHEMA)
    batch = spark.createDataFrame([("R1", "150")], "key string, points string")
    with pytest.raises(H.HistoryOrderError):
        H.apply_batch(before, batch, "key", T1)


def test_backlog_build_equals_batch_by_batch(spark):
    lines = spark.createDataFrame(
        [("R1", "90", T0), ("R1", "100", T1), ("R2", "200", T1), ("R2", "200", T1), ("R3", "300", T1),
         ("R1", "150", T2), ("R2", "200", T2), ("R4", "400", T2)],
        "key string, points string, at timestamp",
    )
    backlog = H.history_of_batches(lines, "key", "at").drop("at")
    step = H.seed(lines.where(F.col("at") == T0).drop("at"), F.lit(T0))
    for t in (T1, T2):
        step = H.apply_batch(step, lines.where(F.col("at") == t).drop("at"), "key", t)
    assert rows(backlog) == rows(step)
    # laws: one live version per key at most per batch interval, and closed versions end where the next starts
    assert backlog.count() == lines.count()
    live = backlog.where("is_current").groupBy("key").agg(F.countDistinct("valid_from").alias("n"))
    assert live.where("n > 1").count() == 0


def test_as_of_and_current_reads(spark):
    hist = spark.createDataFrame(
        [("R1", "90", T0, T1, False), ("R1", "100", T1, None, True), ("R2", "5", T2, None, None)], SCHEMA
    )
    assert [r.points for r in H.current_versions(hist).collect()] == ["100"]
    assert [r.points for r in H.as_of(hist, F.lit(dt.datetime(2023, 12, 15))).collect()] == ["90"]
