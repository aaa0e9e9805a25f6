"""Spark jobs against independent DuckDB statements of their results, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from lakestrata.plans import feed_quality as fq
from lakestrata.plans import feed_quality_sql as fqs
from lakestrata.plans import loads as ld
from lakestrata.plans import loads_sql as lds
from lakestrata.plans import redemptions as rd
from lakestrata.plans import redemptions_sql as rds
from lakestrata.plans import settlement as st
from lakestrata.plans import settlement_sql as sts
from lakestrata.plans import upkeep as up
from lakestrata.plans import upkeep_sql as ups
from tests.conftest import assert_same_rows

CASES = [
    ("monthly_category_cashback", fq.monthly_category_cashback, fqs.MONTHLY_CATEGORY_CASHBACK_SQL),
    ("late_arrival_report", fq.late_arrival_report, fqs.LATE_ARRIVAL_REPORT_SQL),
    ("exact_duplicate_lines", fq.exact_duplicate_lines, fqs.EXACT_DUPLICATE_LINES_SQL),
    ("date_quality_quarantine", fq.date_quality_quarantine, fqs.DATE_QUALITY_QUARANTINE_SQL),
    ("email_mask", fq.email_mask, fqs.EMAIL_MASK_SQL),
    ("household_split_check", fq.household_split_check, fqs.HOUSEHOLD_SPLIT_CHECK_SQL),
    ("changes_without_redemption", fq.changes_without_redemption, fqs.CHANGES_WITHOUT_REDEMPTION_SQL),
    ("changes_apply_order_audit", fq.changes_apply_order_audit, fqs.CHANGES_APPLY_ORDER_AUDIT_SQL),
    ("file_lineage_counts", fq.file_lineage_counts, fqs.FILE_LINEAGE_COUNTS_SQL),
    ("feed_control_check", fq.feed_control_check, fqs.FEED_CONTROL_CHECK_SQL),
    ("accounts_without_redemptions", fq.accounts_without_redemptions, fqs.ACCOUNTS_WITHOUT_REDEMPTIONS_SQL),
    ("account_tier_transitions", fq.account_tier_transitions, fqs.ACCOUNT_TIER_TRANSITIONS_SQL),
    ("top_customers_points", rd.top_customers_points, rds.TOP_CUSTOMERS_POINTS_SQL),
    ("customer_lifetime_summary", rd.customer_lifetime_summary, rds.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("household_points_unpivot", rd.household_points_unpivot, rds.HOUSEHOLD_POINTS_UNPIVOT_SQL),
    ("points_grouping_sets", rd.points_grouping_sets, rds.POINTS_GROUPING_SETS_SQL),
    ("category_share_of_month", rd.category_share_of_month, rds.CATEGORY_SHARE_OF_MONTH_SQL),
    ("customer_running_points", rd.customer_running_points, rds.CUSTOMER_RUNNING_POINTS_SQL),
    ("cohort_retention", rd.cohort_retention, rds.COHORT_RETENTION_SQL),
    ("vendor_fulfillment_lag", rd.vendor_fulfillment_lag, rds.VENDOR_FULFILLMENT_LAG_SQL),
    ("cashback_value_reconciliation", rd.cashback_value_reconciliation, rds.CASHBACK_VALUE_RECONCILIATION_SQL),
    ("program_active_window_check", rd.program_active_window_check, rds.PROGRAM_ACTIVE_WINDOW_CHECK_SQL),
    ("program_month_grid", rd.program_month_grid, rds.PROGRAM_MONTH_GRID_SQL),
    ("catalog_points_deviation", rd.catalog_points_deviation, rds.CATALOG_POINTS_DEVIATION_SQL),
    ("redemptions_without_account", rd.redemptions_without_account, rds.REDEMPTIONS_WITHOUT_ACCOUNT_SQL),
    ("redemptions_asof_account", rd.redemptions_asof_account, rds.REDEMPTIONS_ASOF_ACCOUNT_SQL),
    ("redemption_latest_per_key", rd.redemption_latest_per_key, rds.REDEMPTION_LATEST_PER_KEY_SQL),
    ("raw_vs_trusted_diff", rd.raw_vs_trusted_diff, rds.RAW_VS_TRUSTED_DIFF_SQL),
    ("category_name_normalize", rd.category_name_normalize, rds.CATEGORY_NAME_NORMALIZE_SQL),
    ("points_anomaly_flags", rd.points_anomaly_flags, rds.POINTS_ANOMALY_FLAGS_SQL),
    ("gold_program_month", rd.gold_program_month_frame, rds.GOLD_PROGRAM_MONTH_SQL),
    ("sponsor_settlement", st.sponsor_settlement, sts.SPONSOR_SETTLEMENT_SQL),
    ("points_liability", st.points_liability, sts.POINTS_LIABILITY_SQL),
    ("settlement_corrections", st.settlement_corrections, sts.SETTLEMENT_CORRECTIONS_SQL),
    ("member_statements", st.member_statements, sts.MEMBER_STATEMENTS_SQL),
    ("gold_program_month_incremental", ld.gold_program_month_incremental,
     rds.GOLD_PROGRAM_MONTH_SQL),
    ("related_items", rd.related_items, rds.RELATED_ITEMS_SQL),
    ("member_contact_merge", up.member_contact_merge, ups.MEMBER_CONTACT_MERGE_SQL),
    ("closed_account_purge", up.closed_account_purge, ups.CLOSED_ACCOUNT_PURGE_SQL),
    ("merge_bucketed_rewrite", up.merge_bucketed_rewrite, lds.REDEMPTION_CHANGE_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), sql, root)


LOAD_CASES = [
    ("account_load", "ACCOUNT_LOAD_SQL"),
    ("trusted_current_redemptions", "TRUSTED_CURRENT_REDEMPTIONS_SQL"),
    ("changes_append", "CHANGES_APPEND_SQL"),
    ("redemption_incremental_load", "REDEMPTION_INCREMENTAL_LOAD_SQL"),
    ("batch_single_file", "BATCH_SINGLE_FILE_SQL"),
    ("redemption_history_load", "REDEMPTION_HISTORY_LOAD_SQL"),
    ("redemption_current_versions", "REDEMPTION_CURRENT_VERSIONS_SQL"),
    ("history_as_of", "HISTORY_AS_OF_SQL"),
    ("account_history", "ACCOUNT_HISTORY_SQL"),
    ("merge_upsert_plain", "MERGE_UPSERT_PLAIN_SQL"),
    ("merge_update_if_newer", "MERGE_UPDATE_IF_NEWER_SQL"),
    ("merge_insert_unless_cancelled", "MERGE_INSERT_UNLESS_CANCELLED_SQL"),
    ("merge_delete_cancelled", "MERGE_DELETE_CANCELLED_SQL"),
    ("redemption_change_merge", "REDEMPTION_CHANGE_MERGE_SQL"),
]

TREE_CASES = [
    ("category_paths", rd.category_paths, rds.CATEGORY_PATHS_SQL),
    ("top_items_per_category", rd.top_items_per_category, rds.TOP_ITEMS_PER_CATEGORY_SQL),
    ("category_points_rollup", rd.category_points_rollup, rds.CATEGORY_POINTS_ROLLUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql_name", LOAD_CASES, ids=[c[0] for c in LOAD_CASES])
def test_load_jobs_match_reference_sql(spark, scale, name, sql_name):
    from lakestrata.plans import loads
    from lakestrata.plans import loads_sql

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(loads, name)(spark, root), getattr(loads_sql, sql_name), root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", TREE_CASES, ids=[c[0] for c in TREE_CASES])
def test_tree_jobs_match_reference_sql(spark, scale, name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), sql, root)
