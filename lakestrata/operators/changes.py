"""Replaying a change log onto keyed rows, with a result that does not depend on batching.

Changes of a key are applied one by one in ascending (``change_seq``,
``changed_at``, ``change_id``):

* ``D`` removes every row of the key;
* ``U`` sets a row's values (NULLs included) and its ``updated_at`` when the
  change's ``changed_at`` is later than the row's ``updated_at``;
* ``I`` inserts a row when the key has none, else acts as ``U``;
* other ops are ignored.

The sequential rule has a closed form, so no per-key loop is needed.  A change
can only take effect when its time beats every earlier change's time, hence:

* after the key's last ``D`` (or from the start when the key has no rows)
  the rows are gone until the first ``I``, which opens one row; that row ends
  with the first change, from that ``I`` on, that holds the largest time;
* without any ``D`` on a key that has rows, every row takes the first change
  holding the largest time, if that time is later than the row's own.

Both are window functions over the key's changes and one join of the rows to
a single summary row per key, so the work is linear in rows plus changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ["totalpointsredeemed", "cashbackamount", "postingdate"]


def normalise_changes(changes: DataFrame, key: str = "redemptionid") -> DataFrame:
    """Distinct change records with a key, ``op`` trimmed and upper-cased, only U, D and I kept."""
    return (
        changes.where(F.col(key).isNotNull())
        .distinct()
        .withColumn("op", F.upper(F.trim("op")))
        .where(F.col("op").isin("U", "D", "I"))
    )


def final_change_per_key(changes: DataFrame, key: str = "redemptionid") -> DataFrame:
    """One summary row per key of normalised changes.

    Columns: ``key``, ``has_delete``, ``insert_ok`` (an I follows the last D),
    the winning change's values and time for the delete/insert path
    (``ins_*``) and for the update-only path (``upd_*``).
    """
    order = ["change_seq", "changed_at", "change_id"]
    w = Window.partitionBy(key).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c = changes.withColumn("_pos", F.row_number().over(w))
    c = c.withColumn("_last_d", F.max(F.when(F.col("op") == "D", F.col("_pos"))).over(whole))
    after = F.col("_pos") > F.coalesce(F.col("_last_d"), F.lit(0))
    c = c.withColumn("_first_i", F.min(F.when(after & (F.col("op") == "I"), F.col("_pos"))).over(whole))
    live = F.col("_first_i").isNotNull() & (F.col("_pos") >= F.col("_first_i"))
    vals = [*VALUE_COLUMNS, "changed_at"]
    # first change (in sequence order) holding the largest time: max over struct(time, -pos)
    ins_pick = F.max(F.when(live, F.struct(F.col("changed_at"), (-F.col("_pos")).alias("p"), *[F.col(v).alias(f"v_{v}") for v in vals])))
    upd_pick = F.max(F.struct(F.col("changed_at"), (-F.col("_pos")).alias("p"), *[F.col(v).alias(f"v_{v}") for v in vals]))
    s = c.groupBy(key).agg(
        F.max(F.col("_last_d").isNotNull()).alias("has_delete"),
        F.max(F.col("_first_i").isNotNull()).alias("insert_ok"),
        ins_pick.alias("_ins"),
        upd_pick.alias("_upd"),
    )
    return s.select(
        key, "has_delete", "insert_ok",
        *[F.col(f"_ins.v_{v}").alias(f"ins_{v}") for v in vals],
        *[F.col(f"_upd.v_{v}").alias(f"upd_{v}") for v in vals],
    )


def replay_changes(rows: DataFrame, changes: DataFrame, key: str = "redemptionid") -> DataFrame:
    """Rows after every change has been applied in sequence order.

    ``rows`` has ``key``, the value columns and ``updated_at``; ``changes`` is
    the raw change log (it is normalised here).
    """
    summary = final_change_per_key(normalise_changes(changes, key), key)
    cols = [key, *VALUE_COLUMNS, "updated_at"]
    has_rows = rows.select(key).distinct().withColumn("_has_rows", F.lit(True))
    s = summary.join(has_rows, key, "left")
    # keys whose rows are rebuilt from the first insert after the last delete (or from nothing)
    rebuilt = s.where(F.col("has_delete") | F.col("_has_rows").isNull())
    inserted = rebuilt.where("insert_ok").select(
        key, *[F.col(f"ins_{v}").alias(v) for v in VALUE_COLUMNS], F.col("ins_changed_at").alias("updated_at")
    )
    untouched = rows.join(rebuilt.select(key), key, "left_anti")
    upd = s.where(~F.col("has_delete") & F.col("_has_rows").isNotNull()).select(
        key, *[F.col(f"upd_{v}") for v in [*VALUE_COLUMNS, "changed_at"]]
    )
    j = untouched.join(upd, key, "left")
    take = F.col("upd_changed_at").isNotNull() & (F.col("upd_changed_at") > F.col("updated_at"))
    updated = j.select(
        key,
        *[F.when(take, F.col(f"upd_{v}")).otherwise(F.col(v)).alias(v) for v in VALUE_COLUMNS],
        F.when(take, F.col("upd_changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return updated.select(*cols).unionByName(inserted.select(*cols))
