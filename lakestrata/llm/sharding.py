"""Uniform random sharding with exact shard sizes.

How many rows go from each input file to each shard is drawn first, from
the multivariate hypergeometric distribution: the counts are those of a uniform
shuffle, and every shard's total is exact.  Each partition then permutes its own
rows to fill its counts, the rows are exchanged, and each shard is permuted again.

The matrix of counts is never built as a whole.  The partitions form a binary
tree whose nodes split the shard sizes between their halves by seeded draws, so a
task repeats only the draws on its own path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructField

from lakestrata.llm.common import append_columns, unused, with_row_ids

SHARDS = 40
#: Draws up to this number are made one by one.
FEW = 12


def drawn(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` items drawn at random from ``good`` and ``bad`` ones are good, exactly, whatever the numbers.

    A coin decides for each item whether it is among the n.  That gives nearly n; as many as are too many are
    drawn from those in, or as many as are missing from those left out, in the same way.  All sets of n stay equally likely.
    """
    if 2 * n > good + bad:
        return good - drawn(rng, good, bad, good + bad - n)
    if n <= FEW:
        found = 0
        for k in range(n):
            found += int(rng.integers(good + bad - k)) < good - found
        return found
    share = n / (good + bad)
    of_good, of_bad = int(rng.binomial(good, share)), int(rng.binomial(bad, share))
    extra = of_good + of_bad - n
    if extra > 0:
        return of_good - drawn(rng, of_good, of_bad, extra)
    return of_good + drawn(rng, good - of_good, bad - of_bad, -extra)


def _split(seats: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """``n`` of the shards' seats drawn at random, counted by shard."""
    out, left = np.zeros_like(seats), int(seats.sum())
    for k, s in enumerate(map(int, seats)):
        left -= s
        out[k] = drawn(rng, s, left, n)
        n -= int(out[k])
    return out


def matrix_row(ends: np.ndarray, sizes: np.ndarray, part: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that partition ``part`` sends to each shard, and rows that earlier partitions send there.

    ``ends`` has the running totals of the partitions' rows.
    """
    seats, earlier = sizes.copy(), np.zeros_like(sizes)
    low, high, node = 0, len(ends), 1
    while high - low > 1:
        middle = (low + high) // 2
        first = _split(seats, int(ends[middle - 1] - (ends[low - 1] if low else 0)), np.random.default_rng([seed, node]))
        if part < middle:
            seats, high, node = first, middle, 2 * node
        else:
            seats, earlier, low, node = seats - first, earlier + first, middle, 2 * node + 1
    return seats, earlier


def permuted(values: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a seeded permutation of 0 to ``size - 1`` takes the values: a Feistel network, walked until inside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng([seed, 7]).integers(0, 2**63, 6, dtype=np.uint64)
    out, walking = values.astype(np.uint64), np.arange(len(values))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def assign_shards(
    rows: DataFrame, row: str, shards: int = SHARDS, seed: int = 29, shard: str = "shard", slot: str = "slot"
) -> DataFrame:
    """Add ``shard`` and ``slot`` to a table whose ``row`` tells each row's file and place there; the files are the partitions.

    Shard sizes differ by one row at most; the slots of a shard run from 0 without gaps.
    """
    held = sorted(tuple(r) for r in rows.groupBy(f"{row}.file").count().collect())  # one line per file
    parts = {p: i for i, (p, _) in enumerate(held)}
    ends = np.cumsum([n for _, n in held], dtype=np.int64)
    total = int(ends[-1]) if held else 0
    sizes = np.array([total // shards + (k < total % shards) for k in range(shards)], np.int64)

    def places(p: int) -> tuple[np.ndarray, np.ndarray]:
        counts, earlier = matrix_row(ends, sizes, parts[p], seed)
        order = np.random.default_rng([seed, 3, parts[p]]).permutation(int(counts.sum()))
        to = np.repeat(np.arange(shards), counts)
        nth = np.arange(len(to)) - np.repeat(np.cumsum(counts) - counts, counts) + earlier[to]
        at = np.empty(len(to), np.int64)
        bounds = np.cumsum(counts)
        for k in range(shards):
            own = slice(int(bounds[k] - counts[k]), int(bounds[k]))
            at[own] = permuted(nth[own], int(sizes[k]), seed * 1_000_003 + k)
        shard_of, slot_of = np.empty_like(to), np.empty_like(at)
        shard_of[order], slot_of[order] = to, at
        return shard_of, slot_of

    latest: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # the batches of a task mostly come from one file

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        from_part, index = (batch.column(row).field(k).to_numpy() for k in (0, 1))
        to, at = np.empty(len(index), np.int32), np.empty(len(index), np.int64)
        for p in np.unique(from_part):
            own = from_part == p
            if p not in latest:
                latest.clear()
                latest[p] = places(int(p))
            shard_of, slot_of = latest[p]
            to[own], at[own] = shard_of[index[own]], slot_of[index[own]]
        return [pa.array(to), pa.array(at)]

    return append_columns(rows, place, [StructField(shard, IntegerType()), StructField(slot, LongType())], drop=(row,))


def shuffle_into_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = 29, shard: str = "shard", slot: str = "slot"
) -> DataFrame:
    """All rows in a uniformly random order, cut into shards whose sizes differ by one row at most.

    Adds ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps) and returns the
    rows in that order.  Every row counts, whatever its values: nulls and repeated rows are placed like
    others.  With fewer rows than shards some shards stay empty.  A column named like a result is replaced.
    """
    row = unused(docs, "row")
    placed = assign_shards(with_row_ids(docs, row, "shard-rows"), row, shards, seed, shard, slot)
    return placed.repartitionByRange(shard, slot).sortWithinPartitions(shard, slot)
