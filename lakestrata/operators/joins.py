"""The as-of join, and look-ups that stay parallel when many rows share a key."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame, right: DataFrame, by_left: str, by_right: str, on_left: str, on_right: str, tie_break: list[str]
) -> DataFrame:
    """For each left row, attach the right row of the same ``by`` key with the latest ``on`` at or before it.

    Of right rows with equal ``on``, the one with the greatest ``tie_break`` columns counts, nulls lowest.  Each right row is
    in force until the next one of its key, so a left row meets exactly one and the result is never larger than ``left``.
    The join is an equi-join on the key whose skewed partitions adaptive execution splits; only the right side
    is sorted per key.  Left rows without a match keep NULL right columns.
    """
    rest = [c for c in right.columns if c not in (by_right, on_right, *tie_break)]
    known = right.where(F.col(by_right).isNotNull() & F.col(on_right).isNotNull())
    best = known.groupBy(F.col(by_right).alias("_by"), F.col(on_right).alias("_from")).agg(F.max(F.struct(*tie_break, *rest)).alias("_row"))
    in_force = best.withColumn("_until", F.lead("_from").over(Window.partitionBy("_by").orderBy("_from")))
    now = F.col(on_left)
    met = (F.col(by_left) == F.col("_by")) & (F.col("_from") <= now) & (F.col("_until").isNull() | (F.col("_until") > now))
    values = {by_right: F.col("_by"), on_right: F.col("_from")} | {c: F.col("_row")[c] for c in [*tie_break, *rest]}
    new = [values[c].alias(c) for c in right.columns if c not in left.columns]
    return left.join(in_force, met, "left").select(*left.columns, *new)


#: A key is frequent if it holds more than this part of all rows; so there are fewer than its inverse.
FREQUENT = 1 / 1000


def look_up(rows: DataFrame, table: DataFrame, on: list[str], held: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per key; null where it has none.

    ``held`` is a column of ``table``: how many ``rows`` there are with the key.  Rows with a frequent key
    stay where they are and meet it by broadcast, which is small at any size of the data because few keys can be
    frequent.  The others are joined by a shuffle in which no key is large.  Null keys equal each other.  Both sides are
    read more than once, so they should be stored.
    """
    own = table.toDF(*[f"_of_{c}" for c in table.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in on])
    total = table.agg(F.sum(held)).first()[0] or 0
    frequent = F.col(f"_of_{held}") > float(total) * FREQUENT
    met = rows.join(F.broadcast(own.where(frequent)), same, "left")
    found = F.col(f"_of_{held}").isNotNull()
    others = met.where(~found).select(*rows.columns).join(own.where(~frequent), same, "left")
    new = [F.col(f"_of_{c}").alias(c) for c in table.columns if c not in on and c != held]
    return met.where(found).unionByName(others).select(*rows.columns, *new)
