"""Vectors compressed to short codes: each part of a vector is named by its nearest codebook entry.

A vector is cut into equal parts, and each part position has a codebook.  The books are learnt by
rounds of k-means: every part goes to its nearest entry, then every entry moves to the mean of its
parts.  All of it is whole-number arithmetic, so the same vectors give the same codes anywhere.

Most parts keep their entry from round to round.  So that they need not be compared with the whole
book again, each part keeps its few closest entries with bounds on its distances: an upper one for
its own entry, a lower one for each of the next, and one outer bound for all others.  When the
entries have moved, the bounds are widened by how far they moved.  Only where they no longer tell
which entry is nearest are distances computed: to the few entries in question, or to the
whole book if the outer bound is in question.  Bounds are rounded outwards and ties are settled
by exact distances.  After each round the parts keep as many entries as nearly all of them needed.

Vectors stay in their partitions.  A task sends one line of sums for each entry, so the driver gets
the size of the codebooks times the number of tasks, summed by Spark before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, ShortType, StringType, StructField

from lakestrata.llm.common import append_columns, discard, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Entries that each part keeps at first, besides its own.
CLOSEST = 12
#: Share of the parts whose needs decide how many entries are kept after a round.
SERVED = 0.99


def whole_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Usable vectors with ``vector`` as whole numbers, floor(scale * x).

    Null vectors and those with null, infinite or not-a-number components are left out, and so are
    those whose length differs from most others' (of equally common lengths the greater counts).
    """
    sound = vectors.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    whole = sound.withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
    lengths = sound.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n"))
    usual = lengths.first()
    return whole.where(F.size(vector) == (usual["n"] if usual else 0))


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all values to all entries."""
    most = 2 * max(np.abs(values).max(initial=0), np.abs(entries).max(initial=0))
    # whole numbers below 2 ** 53 are exact as floats, which multiply much faster
    kind = np.float64 if values.shape[1] * int(most) ** 2 * len(entries) < 2**53 else object
    a, b = values.astype(kind), entries.astype(kind)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def _outwards(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Bounds side by side, rounded so that they stay bounds."""
    return np.column_stack([
        np.nextafter(upper.astype(np.float32), np.float32(np.inf)), np.nextafter(lower.astype(np.float32), np.float32(-np.inf))
    ])


def search(values: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value's closest entries, nearest first, and its bounds, from the distances to the whole book."""
    count = len(entries)
    ranked = distances(values, entries) * count + np.arange(count)  # of equal distances the lower index comes first
    some = min(keep + 2, count)
    ranked = np.sort(np.partition(ranked, some - 1, axis=1)[:, :some] if some < count else ranked, axis=1)
    near = np.zeros((len(values), keep + 1), np.int16)
    bounds = np.full((len(values), keep + 2), np.inf)
    near[:, : min(some, keep + 1)] = (ranked % count)[:, : keep + 1]
    bounds[:, :some] = np.sqrt((ranked // count).astype(np.float64))
    return near, _outwards(bounds[:, 0], bounds[:, 1:])


def follow(
    values: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest entries and bounds after the entries ``moved`` that far, and how many other entries each value needed."""
    near, count, keep = near.copy(), len(entries), near.shape[1] - 1
    upper = bounds[:, 0] + moved[near[:, 0]]
    lower = np.column_stack([bounds[:, 1:-1] - moved[near[:, 1:]], bounds[:, -1] - moved.max()])
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]  # each now holds for all entries after it as well
    needed = (upper[:, None] >= lower).sum(axis=1)
    bounds = _outwards(upper, lower)
    for n in range(1, keep + 1):
        rows = np.flatnonzero(needed == n)
        if len(rows):
            asked = near[rows, : n + 1].astype(np.int64)
            gaps = entries[asked] - values[rows, None, :]
            ranked = np.sort((gaps * gaps).sum(axis=2) * count + asked, axis=1)
            near[rows, : n + 1] = ranked % count
            exact = np.sqrt((ranked // count).astype(np.float64))
            bounds[rows, : n + 1] = _outwards(exact[:, 0], exact[:, 1:])
    rows = np.flatnonzero(needed > keep)
    if len(rows):
        near[rows], bounds[rows] = search(values[rows], entries, keep)
    return near, bounds, needed


def _matrix(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), kind))


def _assigned(
    rows: DataFrame, vector: str, books: np.ndarray, keep: int, old: np.ndarray | None = None, kept: int = 0
) -> DataFrame:
    """Add or renew ``near``, ``bounds`` and ``needed``; ``old`` has the books that the present ones were made for.

    ``keep`` entries are kept from now on, ``kept`` were before.
    """
    parts = len(books)

    def assign(batch: pa.RecordBatch) -> list[pa.Array]:
        n = batch.num_rows
        values = _matrix(batch.column(vector), np.int64, n).reshape(n, parts, -1)
        near, bounds, needed = [], [], np.zeros(n, np.int64)
        if old is not None:
            before = _matrix(batch.column("near"), np.int16, n).reshape(n, parts, kept + 1)
            limits = _matrix(batch.column("bounds"), np.float32, n).reshape(n, parts, kept + 2)
        for p, entries in enumerate(books):
            if old is None:
                own = (*search(values[:, p], entries, keep), needed)
            else:
                gaps = (entries - old[p]).astype(np.float64)
                moved = np.nextafter(np.sqrt((gaps * gaps).sum(axis=1)), np.inf)
                # the first bound that is not kept holds for all entries after it, once the smaller ones are carried over
                outer = limits[:, p, keep + 1 :].min(axis=1)
                own = follow(
                    values[:, p], entries, moved, before[:, p, : keep + 1], np.column_stack([limits[:, p, : keep + 1], outer])
                )
            near.append(own[0])
            bounds.append(own[1])
            needed = np.maximum(needed, own[2])
        return [
            _lists(np.hstack(near), pa.int16()), _lists(np.hstack(bounds), pa.float32()), pa.array(needed.astype(np.int16))
        ]

    fields = [
        StructField("near", ArrayType(ShortType(), False)), StructField("bounds", ArrayType(FloatType(), False)),
        StructField("needed", ShortType()),
    ]
    return append_columns(rows, assign, fields)


def _means(rows: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """The books with each entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, count, width = books.shape
    sums = [f"s{i}" for i in range(width)]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total, used = np.zeros((parts * count, width), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            n = batch.num_rows
            if n:
                values = _matrix(batch.column(vector), np.int64, n).reshape(n * parts, width)
                near = _matrix(batch.column("near"), np.int64, n).reshape(n, parts, -1)[:, :, 0]
                entry = (near + np.arange(parts) * count).ravel()
                np.add.at(total, entry, values)
                used += np.bincount(entry, minlength=parts * count)
        held = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(used[held]), *(pa.array(total[held, i]) for i in range(width))], names=["entry", "n", *sums]
        )

    schema = ", ".join(f"{c} long" for c in ["entry", "n", *sums])
    partial = rows.select(vector, "near").mapInArrow(add, schema)
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ["n", *sums]]
    moved = books.reshape(parts * count, width).copy()
    for row in partial.groupBy("entry").agg(*exact).collect():  # at most one line for each entry
        moved[row["entry"]] = [int(row[c]) // int(row["n"]) for c in sums]
    return moved.reshape(books.shape)


def compress(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    closest: int = CLOSEST,
) -> tuple[DataFrame, np.ndarray]:
    """The usable vectors' other columns with ``code`` and ``error``, and the codebooks (part, entry, component).

    ``code`` names each part's entry by two hexadecimal digits, ``error`` is the squared distance
    between the vector in whole numbers and what its code stands for.  See ``whole_vectors`` for the vectors that are
    left out.  The books start as the vectors with the smallest ids (of equal ids the smaller vectors), ids that
    are missing last; with fewer vectors than ``entries`` they are shorter.  Repeated rows are each coded and
    count each.  Without vectors the result and the books are empty.  Columns named ``near``, ``bounds``, ``needed``,
    ``code`` or ``error`` are replaced.  Components must be so small that the squared distances fit a long.
    """
    rows = stored(whole_vectors(vectors, vector, scale), "vector-parts")
    first = rows.orderBy(F.col(vec_id).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    books = np.array([r[0] for r in first], np.int64)
    width = books.shape[1] if len(first) else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    books = books.reshape(len(first), parts, width // parts).swapaxes(0, 1)
    if width:
        keep = min(closest, len(first) - 1)
        nearest = stored(_assigned(rows, vector, books, keep), "vector-codes")
        for _ in range(rounds):
            discard(rows)
            rows, old, kept = nearest, books, keep
            books = _means(rows, vector, old)
            served = rows.agg(F.percentile("needed", SERVED)).first()[0]
            keep = min(keep, max(1, int(served or keep)))
            nearest = stored(_assigned(rows, vector, books, keep, old, kept), "vector-codes")
        discard(rows)
        rows = nearest

    def code(batch: pa.RecordBatch) -> list[pa.Array]:
        n = batch.num_rows
        near = _matrix(batch.column("near"), np.int64, n).reshape(n, parts, -1)[:, :, 0]
        gaps = _matrix(batch.column(vector), np.int64, n).reshape(n, parts, -1) - books[np.arange(parts), near]
        return [pa.array([bytes(c).hex() for c in near.astype(np.uint8)]), pa.array((gaps * gaps).sum(axis=(1, 2)))]

    fields = [StructField("code", StringType()), StructField("error", LongType())]
    return append_columns(rows, code, fields, drop=(vector, "near", "bounds", "needed")), books


def restored(coded: DataFrame, books: np.ndarray, code: str = "code", out: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Add the vector that each code stands for."""

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        near = np.array([list(bytes.fromhex(c)) for c in batch.column(code).to_pylist()])
        return [_lists((books[np.arange(len(books)), near].reshape(len(near), -1) / scale).astype(np.float32), pa.float32())]

    return append_columns(coded, decode, [StructField(out, ArrayType(FloatType(), False))])


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
