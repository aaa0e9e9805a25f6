"""Parsing the comma-separated events feed from its text lines.

A data line has six fields: event id, timestamp (``yyyy-MM-dd HH:mm:ss.SSSSSS``,
UTC), customer id, event type, value and a JSON ``props`` object in double
quotes whose inner quotes are backslash-escaped.  Parsing uses Spark's own CSV
parser (``from_csv``) so a line splits exactly as a file read would split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_FIELDS = [f"_c{i}" for i in range(6)]
_RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_FIELDS)
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

PROPS_SCHEMA = "channel string, item_id string, q string"


def raw_fields(line: str | Column = "line") -> Column:
    """Struct of the first six fields of a CSV line as text; missing fields are NULL, extra ones dropped."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, _RAW_SCHEMA, CSV_OPTIONS)


def split_lines(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Lines as positional text columns ``_c0`` .. ``_c5`` (plus the ``keep`` columns)."""
    keep = keep or []
    return lines.select(*keep, raw_fields(line).alias("_f")).select(*keep, *[F.col(f"_f.{c}") for c in RAW_FIELDS])


def typed_events(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed events from positional fields: lines whose first field is not an integer are dropped.

    ``event_id`` bigint, ``ts`` timestamp (UTC text), ``customer_id`` bigint (NULL if
    not an integer), ``event_type`` trimmed and lower-cased, ``value`` double (NULL
    if absent or not numeric), ``props`` the unescaped JSON text (NULL if empty).
    """
    keep = keep or []
    eid = F.col("_c0").try_cast("bigint")
    return raw.where(eid.isNotNull()).select(
        *keep,
        eid.alias("event_id"),
        F.col("_c1").try_cast("timestamp").alias("ts"),
        F.trim("_c2").try_cast("bigint").alias("customer_id"),
        F.lower(F.trim("_c3")).alias("event_type"),
        F.col("_c4").try_cast("double").alias("value"),
        F.when(F.col("_c5") != "", F.col("_c5")).alias("props"),
    )


def props_fields(props: str | Column = "props") -> Column:
    """Struct (channel, item_id, q) from JSON props; all NULL when props is empty or not valid JSON."""
    c = F.col(props) if isinstance(props, str) else props
    return F.from_json(c, PROPS_SCHEMA, {"mode": "PERMISSIVE"})
