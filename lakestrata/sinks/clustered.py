"""Tables laid out so that a filter on any one of several columns reads few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.sinks import store

BITS = 4
FILES = 96


def _place(column: str, edges: list) -> Column:
    """How many of the ascending ``edges`` lie below the value; 0 for null."""
    return F.coalesce(sum((F.col(column) > F.lit(e)).cast("int") for e in edges), F.lit(0))


def curve(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """Each row's place on a space-filling curve over ``columns``.

    Each column is cut into 2 ** ``bits`` equally full steps; the bits of the steps are interleaved, so rows near
    on the curve are near in every column.
    """
    shares = [k / 2**bits for k in range(1, 2**bits)]
    edges = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]).first()
    steps = [_place(c, sorted(set(edges[c] or []))) for c in columns]
    place = F.lit(0)
    for bit in range(bits):
        for k, step in enumerate(steps):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(steps) + k))
    return place


def overwrite(df: DataFrame, table: str, columns: list[str], files: int = FILES, bits: int = BITS) -> str:
    """Replace the table's rows with ``df`` in ``files`` files along the curve, each sorted by ``columns``.

    ``df`` is read several times: for the steps, for the cut into files and for the write.  Rows with one frequent value
    are spread over the steps of the other columns.
    """
    place = "_place_on_curve"
    placed = df.withColumn(place, curve(df, columns, bits))
    spread = placed.repartitionByRange(files, place, *columns, F.xxhash64(*df.columns)).sortWithinPartitions(*columns)
    return store.overwrite(spread.drop(place), table)
