"""Type-2 history: every delivered state of a key is a version with a validity interval.

A version opens at its batch time (``valid_from``) and closes when a later
batch delivers the same key (``valid_to``); the live version has
``valid_to`` NULL and ``is_current`` true.  There is no change detection: an
unchanged row still makes a new version, and rows of one key in one batch
share one interval.  Keys absent from a batch stay live.

Two ways to build it, with the same result:

* ``apply_batch`` — the daily step: close the live versions of the batch's
  keys and add the batch as new live versions;
* ``history_of_batches`` — a whole backlog in one pass: the end of each
  version is the next batch time of its key, computed over the distinct
  (key, batch time) pairs and joined back, so repeated rows of a hot key are
  reduced before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class HistoryOrderError(ValueError):
    """A batch is not later than a version it would close."""


def seed(batch: DataFrame, batch_ts, valid_from="valid_from", valid_to="valid_to", current="is_current") -> DataFrame:
    """First versions of a snapshot: open at ``batch_ts`` (a value or Column), no end, live."""
    start = batch_ts if isinstance(batch_ts, Column) else F.lit(batch_ts)
    dtype = batch.select(start).schema[0].dataType
    return batch.withColumns({valid_from: start, valid_to: F.lit(None).cast(dtype), current: F.lit(True)})


def apply_batch(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    batch_ts,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current: str = "is_current",
    check_order: bool = True,
) -> DataFrame:
    """History after one batch: the batch's keys lose their live version, the batch rows become live.

    ``batch`` has the history's data columns; NULL keys must have been removed.
    With ``check_order`` a batch time not later than the latest version start
    raises ``HistoryOrderError``.
    """
    ts = F.lit(batch_ts)
    if check_order:
        latest = history.agg(F.max(valid_from)).first()[0]
        if latest is not None and not (batch_ts > latest):
            raise HistoryOrderError(f"batch time {batch_ts} is not later than {latest}")
    keys = batch.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    j = history.join(keys, history[key] == keys["_k"], "left")
    close = F.coalesce(F.col("_hit"), F.lit(False)) & F.col(current).eqNullSafe(True)
    dtype = history.schema[valid_to].dataType
    closed = j.select(
        *[
            (F.when(close, ts.cast(dtype)).otherwise(F.col(c)).alias(c) if c == valid_to
             else F.when(close, F.lit(False)).otherwise(F.col(c)).alias(c) if c == current
             else F.col(c))
            for c in history.columns
        ]
    )
    new = seed(batch, ts.cast(dtype), valid_from, valid_to, current)
    return closed.unionByName(new.select(*history.columns))


def history_of_batches(
    rows: DataFrame,
    key: str,
    batch_col: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current: str = "is_current",
) -> DataFrame:
    """Versions of every row, each batch applied in ascending ``batch_col`` order.

    ``valid_from`` is the row's batch time; ``valid_to`` the next later batch
    time that holds the same key (NULL when none); ``is_current`` marks rows
    with no later batch.  Rows must have non-NULL keys.
    """
    pairs = rows.select(F.col(key).alias("_k"), F.col(batch_col).alias("_b")).distinct()
    nxt = pairs.withColumn("_next", F.lead("_b").over(Window.partitionBy("_k").orderBy("_b")))
    j = rows.join(nxt, (rows[key] == nxt["_k"]) & (rows[batch_col] == nxt["_b"]))
    return j.drop("_k", "_b").withColumns(
        {valid_from: F.col(batch_col), valid_to: F.col("_next"), current: F.col("_next").isNull()}
    ).drop("_next")


def apply_batches(history: DataFrame, rows: DataFrame, key: str, batch_col: str) -> DataFrame:
    """History after several batches, all later than those it holds, in one pass.

    A live version ends at the first of the new batches that holds its key.
    """
    first = rows.groupBy(F.col(key).alias("_k")).agg(F.min(batch_col).alias("_end"))
    ends = F.col("is_current") & F.col("_end").isNotNull()
    closed = history.join(first, history[key] == first["_k"], "left").withColumns({
        "valid_to": F.when(ends, F.col("_end")).otherwise(F.col("valid_to")), "is_current": F.col("is_current") & ~ends
    })
    return closed.select(*history.columns).unionByName(history_of_batches(rows, key, batch_col).select(*history.columns))


def current_versions(history: DataFrame, current: str = "is_current") -> DataFrame:
    """Live versions; a NULL flag counts as not live."""
    return history.where(F.col(current).eqNullSafe(True))


def as_of(history: DataFrame, instant, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions that were live at ``instant``: started at or before it and not ended by then."""
    t = F.lit(instant)
    return history.where((F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (F.col(valid_to) > t)))
