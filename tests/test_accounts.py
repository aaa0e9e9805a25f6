"""Open accounts merged month by month, and the erasure of members."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakestrata.operators.merge import MergeConflict
from lakestrata.plans import accounts as ac
from lakestrata.plans import accounts_sql as acs
from lakestrata.plans.loads import new_lake
from lakestrata.sinks import store
from lakestrata.sources import tables as T
from tests.conftest import assert_same_rows, data_root, normalised


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_open_accounts(spark, scale):
    root = data_root(scale)
    lake = new_lake(spark, "accounts-test")
    result = ac.gold_accounts_merge(spark, root, lake)
    assert_same_rows(result, acs.GOLD_ACCOUNTS_MERGE_SQL, root)
    before = normalised(result.collect())
    ac.merge_accounts(lake, lake.read("trusted", "account"))
    gold = lake.path("gold", "open_account")
    assert normalised(lake.read("gold", "open_account").collect()) == before
    assert sorted(r.path for r in store.read_manifest(spark, gold).collect()) == store.live_files(spark, gold)


def test_two_states_of_one_account_stop_the_merge(spark):
    root = data_root("sf0.001")
    lake = new_lake(spark, "accounts-test")
    lake.write(T.programs(spark, root), "trusted", "program")
    accounts = T.account_snapshots(spark, root).where("upper(trim(status)) <> 'CLOSED'")
    ac.merge_accounts(lake, accounts)
    with pytest.raises(MergeConflict):
        ac.merge_accounts(lake, accounts, f"SELECT * FROM ({ac.ACCOUNT_STATE_QUERY}) CROSS JOIN (VALUES (1), (2)) AS twice(n)")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_members_leave_no_trace(spark, scale):
    root = data_root(scale)
    lake = new_lake(spark, "erasure-test")
    members = {r[0] for r in ac.members_to_erase(T.account_snapshots(spark, root)).collect()}
    first = ac.member_erasure(spark, root, lake)
    assert members and first.where("erased").count() > 0
    assert_same_rows(first, acs.MEMBER_ERASURE_SQL, root)
    for table in ("account", "event"):
        assert not members & {r[0] for r in lake.read("trusted", table).select("customer_id").distinct().collect()}
    assert lake.read("trusted", "event").where(F.col("customer_id").isNotNull()).count() > 0
    assert normalised(ac.member_erasure(spark, root, lake).collect()) == normalised(first.collect())


def test_a_member_with_very_many_lines_is_erased_in_several_tasks(spark):
    lake = new_lake(spark, "erasure-test")
    n = F.col("id").cast("string")
    lines = spark.range(0, 20000, 1, 8).select(
        n.alias("redemptionid"), *[F.lit("7" if c == "customerid" else None).cast("string").alias(c) for c in ac.PERSONAL_COLUMNS],
        F.sha2(n, 256).alias("redemptiondescription"), F.lit(False).alias("erased"),
    )
    lake.write(lines, "trusted", "redemption")
    lake.write(spark.sql("SELECT 7L AS customer_id, 'B1' AS bankcustomernumber"), "trusted", "account")
    lake.write(spark.sql("SELECT 1L AS event_id, 7L AS customer_id"), "trusted", "event")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ac.erase_members(lake, spark.sql("SELECT 7L AS customer_id"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    erased = lake.read("trusted", "redemption").where("erased AND customerid IS NULL")
    assert erased.count() == 20000
    assert erased.select("_metadata.file_path").distinct().count() > 1
