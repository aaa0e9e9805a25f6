"""Rows that no other row beats on several criteria at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 1024


def _unbeaten(values: np.ndarray) -> np.ndarray:
    """Places of the rows of ``values`` (less is better) that no other row beats."""
    order = np.lexsort(values.T[::-1])  # a row that beats another comes before it
    best, kept = np.empty((0, values.shape[1])), []
    for at in range(0, len(order), _CHUNK):
        places = order[at : at + _CHUNK]
        own = values[places]
        rivals = np.concatenate([best, own])
        beaten = np.zeros(len(own), bool)
        for cut in range(0, len(rivals), _CHUNK):
            some = rivals[cut : cut + _CHUNK, None, :]
            beaten |= ((some <= own).all(axis=2) & (some < own).any(axis=2)).any(axis=0)
        kept.append(places[~beaten])
        best = np.concatenate([best, own[~beaten]])
    return np.sort(np.concatenate(kept))


def skyline(rows: DataFrame, low: list[str], high: list[str], gather: int = 8) -> DataFrame:
    """The rows that no other row beats; nulls in a criterion are not allowed.

    One row beats another if it is at least as good in every criterion and better in one: less is better for
    ``low``, more for ``high``.  Rows equal in all of them stay together.  Each partition drops the rows that are beaten
    inside it; what is left is gathered in ``gather`` times fewer partitions, again and again, until one
    holds the result.  Pairs of rows are never formed by a join.
    """

    def thin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if batch.num_rows:
                new = pa.Table.from_batches([batch])
                held = new if held is None else pa.concat_tables([held, new])
                signs = [(c, 1.0) for c in low] + [(c, -1.0) for c in high]
                values = np.column_stack([held.column(c).to_numpy().astype(np.float64) * s for c, s in signs])
                held = held.take(_unbeaten(values))
        if held is not None:
            yield from held.combine_chunks().to_batches()

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartition(parts, F.xxhash64(*low, *high)).mapInArrow(thin, rows.schema)
    while parts > 1:
        parts = max(1, parts // gather)
        spread = spread.repartition(parts).mapInArrow(thin, rows.schema)
    return spread
