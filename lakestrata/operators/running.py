"""Running totals that stay parallel when one group holds a large share of the rows.

A window ``partitionBy(group).orderBy(...)`` puts a whole group in one task.  With
a hot member (a pooled account can hold a tenth of all redemptions or more)
that task becomes the job.  Instead the rows are range-partitioned on the full
sort order, so a hot group is spread over many partitions; each partition
computes its local running sums, and per partition the sum of the group's rows
in earlier partitions is added as an offset.  The offset table has one row per
(partition, group) pair and is shuffled, not broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str,
    out: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the group's rows up to and including this one.

    ``order`` must make the order within a group total (end it with a unique column).
    NULL values count as zero.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, group, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    v = F.coalesce(F.col(value), F.lit(0))
    local_w = (
        Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("_local", F.sum(v).over(local_w))
    totals = ranged.groupBy("_part", group).agg(F.sum(v).alias("_part_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_part_total").over(
                Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_part_total")
    return (
        local.join(offsets, ["_part", group], "left")
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast(df.schema[value].dataType))
        .drop("_part", "_local", "_offset")
    )
