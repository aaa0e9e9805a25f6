"""Joins of periods that overlap in time."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_DAYS = 30


def overlapping_pairs(
    periods: DataFrame, group: list[str], owner: str, start: str, end: str, bin_days: int = BIN_DAYS
) -> DataFrame:
    """Each overlapping pair of periods of two owners in one group, once, as ``group``, ``a``, ``b``, ``start`` and ``end``.

    Periods are days from ``start`` up to, but not including, ``end`` (null: open).  ``a`` is the smaller owner.
    Of two periods that overlap, one is running on the day the other starts.  So a period
    is named once for the time bin it starts in, and once for every bin it runs through, up to the last start of any
    period; pairs meet by equality in the one bin where the later of them starts.  Bins spread a group with very many
    periods over many tasks, and only periods near in time are compared.
    """
    bin_of = lambda day: F.floor(F.unix_date(day) / bin_days)
    last = periods.agg(F.max(start).alias("last_start"))  # one row
    own = periods.where(F.col(end).isNull() | (F.col(end) > F.col(start))).select(*group, owner, start, end).distinct()
    running = own.crossJoin(F.broadcast(last)).withColumn("_end", F.least(F.date_sub(end, 1), "last_start")).select(
        *[F.col(c).alias(f"_{c}") for c in group], F.col(owner).alias("_a"), F.col(start).alias("_from"), F.col(end).alias("_to"),
        F.explode(F.sequence(bin_of(start), bin_of("_end"))).alias("_bin"),
    )
    same = reduce(and_, [F.col(c) == F.col(f"_{c}") for c in group])
    # of two that start on one day, the smaller owner's counts as running
    before = (F.col("_from") < F.col(start)) | ((F.col("_from") == F.col(start)) & (F.col("_a") < F.col(owner)))
    met = own.withColumn("bin", bin_of(start)).join(running, same & (F.col("bin") == F.col("_bin")))
    met = met.where(before & (F.col("_a") != F.col(owner)) & (F.col("_to").isNull() | (F.col("_to") > F.col(start))))
    return met.select(
        *group, F.least("_a", owner).alias("a"), F.greatest("_a", owner).alias("b"), start, F.least(end, "_to").alias(end)
    )
