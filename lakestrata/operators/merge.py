"""Conditional merge of a change set into a table, as DataFrame joins.

Semantics (target rows ``t``, source rows ``s``, matched on equal keys or by any condition ``on``):

* a matched target row is removed when ``delete_if`` holds;
* otherwise it takes every source value (NULLs included) when ``update_if``
  holds or is absent, else it is kept unchanged;
* an unmatched source row is inserted when ``insert_if`` holds or is absent;
* unmatched target rows are kept; a condition that is NULL counts as false;
* NULL keys never match; two source rows matching one target row is an error.

Conditions are Column expressions over the aliased inputs, e.g.
``F.col("s.updated_at") > F.col("t.updated_at")``.  Plan: a left join of the
target to the source, which the planner broadcasts if it is small enough, a left-anti join of the source against the
target's key columns, and a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



class MergeConflict(ValueError):
    """More than one source row matches the same target row."""


def _key_cond(keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    return cond


def check_single_match(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise ``MergeConflict`` when a key repeated in the source also exists in the target."""
    repeated = source.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    clash = repeated.join(target.select(*keys), keys, "left_semi").limit(1).count()
    if clash:
        raise MergeConflict("several source rows match one target row")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update_if: Column | None = None,
    insert_if: Column | None = None,
    delete_if: Column | None = None,
    check: bool = True,
    on: Column | None = None,
) -> DataFrame:
    """The target after merging ``source`` into it; columns and order are the target's.

    The source must hold every target column (extra columns may be used in
    conditions but are not stored).  Values are cast to the target's types.
    ``on`` replaces the comparison of keys, for ranges, null-safe or differently named columns.
    """
    missing = [c for c in target.columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    if check:
        if on is None:
            check_single_match(target, source, keys)
        else:
            numbered = target.withColumn("_row", F.monotonically_increasing_id()).alias("t")
            if not numbered.join(source.alias("s"), on).groupBy("t._row").count().where("count > 1").isEmpty():
                raise MergeConflict("several source rows match one target row")
    match = _key_cond(keys) if on is None else on
    cols = target.columns
    src = source.withColumn("_matched", F.lit(True))
    joined = target.alias("t").join(src.alias("s"), match, "left")
    matched = F.coalesce(F.col("s._matched"), F.lit(False))
    delete = matched & F.coalesce(delete_if, F.lit(False)) if delete_if is not None else F.lit(False)
    update = matched & (F.coalesce(update_if, F.lit(False)) if update_if is not None else F.lit(True))
    kept = joined.where(~delete).select(
        *[F.when(update, F.col(f"s.{c}").cast(target.schema[c].dataType)).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    )
    unmatched = source.alias("s").join((target.select(*keys) if on is None else target).alias("t"), match, "left_anti")
    if insert_if is not None:
        unmatched = unmatched.where(F.coalesce(insert_if, F.lit(False)))
    inserts = unmatched.select(*[F.col(f"s.{c}").cast(target.schema[c].dataType).alias(c) for c in cols])
    return kept.unionByName(inserts)
