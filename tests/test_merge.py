"""Merge semantics on small hand-built tables, including NULL keys, NULL conditions and conflicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakestrata.operators.merge import MergeConflict, merge

SCHEMA = "id int, val string, ver int, op string"

TARGET = [(1, "a", 1, "U"), (2, "b", 5, "U"), (3, "c", 1, "U"), (4, "d", 1, "U"), (7, "g", 1, "U"), (None, "n", 1, "U")]
SOURCE = [(1, "A", 2, "U"), (2, "B", 2, "U"), (3, "C", 2, "D"), (5, "E", 1, "U"), (6, "F", 1, "D"), (7, "G", None, "U"), (None, "N", 2, "U")]


def upd():
    return F.col("s.ver") > F.col("t.ver")


def ins():
    return F.col("s.op") != "D"


def dele():
    return F.col("s.op") == "D"


def vals(df):
    return sorted(r.val for r in df.collect())


@pytest.mark.parametrize(
    "conds,expected",
    [
        ({}, ["A", "B", "C", "E", "F", "G", "N", "d", "n"]),
        ({"update_if": upd}, ["A", "C", "E", "F", "N", "b", "d", "g", "n"]),
        ({"insert_if": ins}, ["A", "B", "C", "E", "G", "N", "d", "n"]),
        ({"delete_if": dele}, ["A", "B", "E", "F", "G", "N", "d", "n"]),
        ({"update_if": upd, "insert_if": ins, "delete_if": dele}, ["A", "E", "N", "b", "d", "g", "n"]),
    ],
    ids=["plain", "update_if", "insert_if", "delete_if", "all_three"],
)
def test_merge_cases(spark, conds, expected):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    out = merge(t, s, ["id"], **{k: v() for k, v in conds.items()})
    assert vals(out) == expected
    assert out.columns == t.columns


def test_second_source_row_for_a_matched_key_is_an_error(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE + [(1, "A2", 3, "U")], SCHEMA)
    with pytest.raises(MergeConflict):
        merge(t, s, ["id"])


def test_repeated_unmatched_source_rows_are_all_inserted(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([(5, "E", 1, "U"), (5, "E2", 1, "U")], SCHEMA)
    out = merge(t, s, ["id"])
    assert sorted(r.val for r in out.where("id = 5").collect()) == ["E", "E2"]


def test_source_missing_a_target_column_is_an_error(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([(1, 2, "U")], "id int, ver int, op string")
    with pytest.raises(ValueError):
        merge(t, s, ["id"])


def test_empty_source_changes_nothing(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([], SCHEMA)
    assert vals(merge(t, s, ["id"])) == vals(t)


def test_one_source_row_updates_every_repeated_target_row(spark):
    t = spark.createDataFrame([(1, "a", 1, "U"), (1, "a", 1, "U")], SCHEMA)
    s = spark.createDataFrame([(1, "A", 2, "U")], SCHEMA)
    assert vals(merge(t, s, ["id"])) == ["A", "A"]


def test_merge_plan_is_an_equi_join(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    plan = merge(t, s, ["id"], update_if=upd(), check=False)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "Python" not in plan


def test_merge_on_any_condition(spark):
    t = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (2, 7, "c")], "id int, program int, v string")
    s = spark.createDataFrame([(1, None, "A"), (3, None, "N")], "id int, program int, v string")
    null_safe = (F.col("t.id") == F.col("s.id")) & F.col("t.program").eqNullSafe(F.col("s.program"))
    assert sorted(r.v for r in merge(t, s, [], on=null_safe).collect()) == ["A", "N", "b", "c"]
    s = spark.createDataFrame([(1, None, "x", 4, 9)], "id int, program int, v string, low int, high int")
    within = (F.col("t.id") == F.col("s.id")) & F.col("t.program").between(F.col("s.low"), F.col("s.high"))
    gone = merge(t, s, [], on=within, delete_if=F.lit(True), insert_if=F.lit(False))
    assert sorted(r.v for r in gone.collect()) == ["a", "c"]
    with pytest.raises(MergeConflict):
        merge(t, s.union(s), [], on=within)
