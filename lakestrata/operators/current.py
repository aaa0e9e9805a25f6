"""The current line per redemption: resolving restatements and repeated deliveries.

A redemption can be delivered again in a later file with changed values, and a
file can repeat a line.  The current line of a redemption is the one with the
latest ``landed_at``, then the greatest ``source_file``, then the greatest
content (the 38 columns in file order, NULL lowest), so the choice is total and
does not depend on row order.

Plan: one shuffle on the trimmed key plus a per-key sort.  Filtering
``row_number() = 1`` lets Catalyst insert a partial window-group limit before
the exchange, so even a key that holds a large share of all lines is reduced on
the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.sources.tables import REDEMPTION_COLUMNS

KEY = "key"


def redemption_key(c: str = "redemptionid") -> Column:
    """The business key of a redemption line: its id with surrounding spaces removed."""
    return F.trim(F.col(c))


def latest_first() -> list[Column]:
    """Sort order that puts a redemption's current line first."""
    return [F.col("landed_at").desc(), F.col("source_file").desc()] + [
        F.col(c).desc_nulls_last() for c in REDEMPTION_COLUMNS
    ]


def with_version_rank(feed: DataFrame, name: str = "version_rank", per: str | None = None) -> DataFrame:
    """Lines with a non-null key, each ranked within its key (1 = current line), or within each value of ``per`` there."""
    keyed = feed.withColumn(KEY, redemption_key()).where(F.col(KEY).isNotNull())
    return keyed.withColumn(name, F.row_number().over(Window.partitionBy(KEY, *([per] if per else [])).orderBy(*latest_first())))


def current_lines(feed: DataFrame, per: str | None = None) -> DataFrame:
    """One row per non-null trimmed redemptionid: its current line, plus column ``key``.

    With ``per``, such as a month of landing, one row for each of that column's values: the line that was current then.
    """
    return with_version_rank(feed, "_rank", per).where(F.col("_rank") == 1).drop("_rank")
