"""Physical plans: column pruning and filter pushdown reach the scan, no Python runs per row, no nested loops."""

from __future__ import annotations

import pytest

from lakestrata.plans import feed_quality as fq
from lakestrata.plans import loads as L
from lakestrata.plans import redemptions as rd
from lakestrata.sources import tables as T
from tests.conftest import data_root


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString() + "\n" + df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in text.splitlines() if "ReadSchema" in line]


JOBS = [
    rd.top_customers_points, rd.customer_lifetime_summary, rd.points_grouping_sets, rd.customer_running_points,
    rd.cohort_retention, rd.redemptions_asof_account, rd.raw_vs_trusted_diff, rd.redemption_latest_per_key,
    fq.monthly_category_cashback, fq.column_null_profile, fq.feed_control_check, fq.approx_distinct_members,
    rd.cashback_value_reconciliation, rd.program_month_grid,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_and_no_nested_loop(spark, job):
    plan = executed(job(spark, data_root()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_scan_reads_only_the_needed_columns(spark):
    schemas = read_schemas(fq.monthly_category_cashback(spark, data_root()))
    assert schemas
    for line in schemas:
        for col in ("redemptionid", "personalization", "redemptiondescription", "source_file"):
            assert f"{col}:" not in line


def test_latest_batch_filter_is_pushed_to_the_scan(spark):
    feed = T.redemption_feed(spark, data_root())
    latest = feed.agg({"landed_at": "max"}).first()[0]
    from pyspark.sql import functions as F

    plan = executed(feed.where(F.col("landed_at") == F.lit(latest)))
    assert "PushedFilters: [IsNotNull(landed_at), EqualTo(landed_at" in plan


def test_current_line_is_reduced_before_the_shuffle(spark):
    plan = executed(rd.current_redemptions(spark, data_root()))
    assert plan.count("WindowGroupLimit") >= 1


def test_merge_broadcasts_a_small_change_set(spark):
    from lakestrata.operators.merge import merge

    target = L.change_merge_target(T.redemption_feed(spark, data_root()))
    source = L.change_merge_source(T.redemption_changes(spark, data_root()))
    plan = merge(target, source, ["redemptionid"], check=False)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_versions_are_counted_without_moving_whole_lines(spark):
    plan = executed(rd.redemption_latest_per_key(spark, data_root("sf0.001")))
    moved = [line for line in plan.splitlines() if "HashAggregate(keys=[key" in line and "redemptiondescription" in line]
    assert "digest" in plan and not moved


def test_digests_tell_lines_apart(spark):
    rows = spark.sql("""SELECT * FROM VALUES (NULL, '', TIMESTAMP'2024-01-01 00:00:00.000001'), ('', NULL, TIMESTAMP'2024-01-01 00:00:00.000001'),
        ('null', '', TIMESTAMP'2024-01-01 00:00:00.000001'), (NULL, '', TIMESTAMP'2024-01-01 00:00:00.000002') AS t(a, b, landed_at)""")
    assert rows.select(rd.line_digest(["a", "b", "landed_at"])).distinct().count() == 4
