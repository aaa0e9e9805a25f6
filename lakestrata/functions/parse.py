"""Parsers for the redemption feed's text columns.

Every field of the pipe-delimited feed arrives as text.  These helpers turn the
text into typed values with JVM-side expressions (no Python UDFs), returning
NULL for text that is not a valid value of the wanted type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and points keep two decimal places everywhere.
MONEY = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c, dtype: str = MONEY) -> Column:
    """Text with surrounding spaces removed, read as a plain decimal number; NULL otherwise.

    ``"1500.00"`` reads as 1500 and ``"-250"`` as -250; text with a currency code or
    other characters is NULL.
    """
    t = F.trim(_col(c))
    plain = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, t.try_cast(dtype))


def as_bigint(c) -> Column:
    """Trimmed text read as a whole number (bigint); NULL if it is not one."""
    return F.trim(_col(c)).try_cast("bigint")


def as_int(c) -> Column:
    """Trimmed text read as a whole number (int); NULL if it is not one."""
    return F.trim(_col(c)).try_cast("int")


def as_day(c) -> Column:
    """A date written as ``yyyyMMdd`` or ``yyyy-MM-dd``; NULL if neither gives a real date."""
    t = _col(c)
    compact = F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(t, F.lit("yyyyMMdd")).cast("date"))
    dashed = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))
    return F.coalesce(compact, dashed)


def year_month_prefix(c) -> Column:
    """The first six characters of a date text, as the feed's month key (``20240115`` -> ``202401``)."""
    return F.substring(_col(c), 1, 6)


def clean_lower(c) -> Column:
    """Trim and lower-case a label; empty text becomes NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t != "", t)


def path_segment(c, index: int) -> Column:
    """Zero-based element of a ``/``-separated path; negative ones count from the end.  NULL past either end."""
    parts = F.split(_col(c), "/")
    return F.get(parts, index if index >= 0 else F.size(parts) + index)


def file_name_of(path_col) -> Column:
    """The decoded last segment of a file path or URI (``day%201.csv`` -> ``day 1.csv``).

    ``+`` is protected before decoding so that it stays a plus sign.
    """
    last = F.substring_index(_col(path_col), "/", -1)  # a pattern would search the path anew from each of its characters
    return F.url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


# A double-quoted CSV field in which a backslash escapes the next character.
# Possessive, so that a field of any length is read without recursion.
QUOTED_FIELD = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def csv_field_count(line) -> Column:
    """Number of comma-separated fields in a CSV line, not counting commas inside quotes."""
    bare = F.regexp_replace(_col(line), QUOTED_FIELD, "")
    return (F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1).cast("int")
