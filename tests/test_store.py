"""The versioned table store: in-place overwrite, checked append, manifests, single files, failed writes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakestrata.sinks import store


def fresh(spark):
    return os.path.join(tempfile.mkdtemp(prefix="store-"), "t")


def test_overwrite_may_read_its_own_table(spark):
    path = fresh(spark)
    store.overwrite(spark.range(5).withColumn("v", F.col("id") * 2), path)
    cur = store.read(spark, path)
    store.overwrite(cur.withColumn("v", F.col("v") + 1), path)
    assert sorted(r.v for r in store.read(spark, path).collect()) == [1, 3, 5, 7, 9]


def test_append_keeps_duplicates_and_rejects_other_schemas(spark):
    path = fresh(spark)
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id bigint, v string")
    store.append(df, path)
    store.append(df, path)
    assert store.read(spark, path).count() == 4
    with pytest.raises(store.SchemaMismatch):
        store.append(df.withColumn("extra", F.lit(1)), path)
    with pytest.raises(store.SchemaMismatch):
        store.append(df.select(F.col("id").cast("int"), "v"), path)
    assert store.read(spark, path).count() == 4


def test_manifest_lists_exactly_the_live_files(spark):
    path = fresh(spark)
    store.overwrite(spark.range(100).repartition(3), path)
    store.overwrite(spark.range(10).repartition(2), path)
    listed = [r.path for r in store.read_manifest(spark, path).collect()]
    assert len(listed) == len(set(listed)) == 2
    assert spark.read.parquet(*listed).count() == 10
    assert store.read(spark, path).count() == 10


def test_single_file_write(spark):
    path = fresh(spark)
    store.overwrite(spark.range(1000).repartition(7), path, files=1)
    assert len(store.live_files(spark, path)) == 1


def test_uncommitted_version_is_invisible(spark):
    path = fresh(spark)
    store.overwrite(spark.range(3), path)
    # a version folder without Spark's commit marker, as left by an interrupted job
    spark.range(50).write.parquet(f"{path}/_v/00000009-overwrite-interrupted")
    os.remove(f"{path}/_v/00000009-overwrite-interrupted/_SUCCESS")
    assert store.read(spark, path).count() == 3


def test_append_batches_in_order(spark):
    path = fresh(spark)
    df = spark.createDataFrame(
        [(1, "2024-01-02"), (2, "2024-01-01"), (3, "2024-01-02"), (4, "2024-01-03")], "id bigint, day string"
    ).withColumn("day", F.to_date("day"))
    folders = store.append_batches(df, path, "day")
    assert len(folders) == 3
    assert [spark.read.parquet(f).count() for f in folders] == [1, 2, 1]
    assert sorted(r.id for r in store.read(spark, path).collect()) == [1, 2, 3, 4]


def test_append_batches_adds_late_rows_once(spark):
    path = fresh(spark)
    rows = lambda *r: spark.createDataFrame(r, "id bigint, day string").withColumn("day", F.to_date("day"))
    first, late = rows((1, "2024-01-01"), (2, "2024-01-02"), (3, None)), rows((4, "2024-01-01"), (5, "2024-01-03"))
    assert [len(store.append_batches(df, path, "day")) for df in (first, late, first, late)] == [3, 2, 0, 0]
    assert sorted(r.id for r in store.read(spark, path).collect()) == [1, 2, 3, 4, 5]


def test_batch_given_again_with_further_rows_adds_only_those(spark):
    path = fresh(spark)
    rows = lambda *r: spark.createDataFrame([(i, "2024-01-01") for i in r], "id bigint, day string")
    for given in ((1, 2, 2), (1, 2, 2, 3), (2, 2, 2), (1, 2, 2, 2, 3)):
        store.append_batches(rows(*given), path, "day")
    assert sorted(r.id for r in store.read(spark, path).collect()) == [1, 2, 2, 2, 3]


def test_partitioned_table_prunes_and_lists_nested_files(spark):
    path = fresh(spark)
    df = spark.range(40).withColumn("m", (F.col("id") % 4).cast("string"))
    store.overwrite(df, path, partition_by=["m"])
    back = store.read(spark, path)
    assert back.count() == 40 and sorted(back.columns) == ["id", "m"]
    assert back.where("m = '1'").count() == 10
    plan = back.where("m = '1'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    listed = [r.path for r in store.read_manifest(spark, path).collect()]
    assert len(listed) == len(store.live_files(spark, path)) >= 4
