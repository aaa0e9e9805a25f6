"""Removal of repeated passages by distributed prefix doubling.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier in
the corpus.  Positions are ranked by ever longer prefixes, as in the construction of
a suffix array: equal ranks mean equal prefixes, and a position whose rank is unique
drops out.

1. *A third of the length, at sampled positions.*  Among the strings of
   ``GRAM`` bytes inside a window of ``length`` bytes, the one with the smallest hash
   is the window's anchor.  Equal windows have equal anchors at the same place, so only
   anchors that recur can lie in repeated windows; about one position in 35 is an anchor.
2. *The whole surroundings of an anchor*, that is all windows it stands for.  If they
   recur as a whole, all but the first occurrence are repeated.
3. *Single windows*, where surroundings agree in part: at the edges of repeated passages.
   Their positions are sorted by the rank of the first half of the length; those that are
   not unique are ranked again by the pair of that and the rank at the offset of a half.

Repeats inside one Arrow batch are settled there, which keeps a passage that many
documents share from gathering in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, LongType, StringType, StructField, StructType

from lakestrata.llm.common import append_columns, stored, text_bytes, unused
from lakestrata.operators.joins import look_up
from lakestrata.operators.running import running_total

LENGTH = 100
GRAM = 32
#: Positions hashed at once; their number needs 20 bits.
_STEP = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, built by doubling."""
    out, done = None, 0
    part, length = _BYTES[data], 1
    while True:
        if size & length:
            if out is None:
                out = part
            else:
                n = len(data) - done - length + 1
                out = out[:n] * np.uint64(pow(_MULTIPLIER, length, 2**64)) + part[done : done + n]
            done += length
        if done == size:
            return out[: max(0, len(data) - size + 1)]
        n = max(0, len(data) - 2 * length + 1)
        part = part[:n] * np.uint64(pow(_MULTIPLIER, length, 2**64)) + part[length : length + n]
        length *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def anchors(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows in the concatenated texts, which end at ``ends``.

    Returns arrays: hash of the anchor, hash of its surroundings, first and last window start.
    """
    parts = []
    for base in range(0, len(data) - length + 1, _STEP):
        piece = data[base : base + _STEP + length - 1]
        grams = gram_hashes(piece, gram)
        low = np.uint64(_STEP * 2 - 1)
        keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        at = (window_minima(keyed, length - gram + 1) & low).astype(np.int64)
        start = np.arange(len(at))
        doc = np.searchsorted(ends, base + start, "right")
        valid = base + start + length <= ends[doc]
        start, at, doc = start[valid], at[valid], doc[valid]
        if not len(start):
            continue
        new = np.ones(len(start), bool)
        new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]) | (np.diff(start) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        lo, hi, anchor = start[first], start[last], at[first]
        end = hi + length - gram
        around = ((anchor - lo) * 1_000 + hi - lo).astype(np.uint64)
        for offset in range(0, 2 * length, gram):
            around = (around ^ (around >> np.uint64(29))) * np.uint64(_MULTIPLIER) + grams[np.minimum(lo + offset, end)]
        parts.append((grams[anchor], around, lo + base, hi + base))
    if not parts:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _joined(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other, and where each text ends."""
    ends = np.cumsum([len(t or b"") for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(t or b"" for t in texts), np.uint8), ends


ANCHOR = StructType([
    StructField("gram", LongType()),
    StructField("around", LongType()),
    StructField("doc", LongType()),
    StructField("lo", LongType()),
    StructField("hi", LongType()),
])


def anchor_rows(docs: DataFrame, doc_id: str, text: str, length: int, gram: int) -> DataFrame:
    """Anchors of all documents: hash, hash of the surroundings, document, first and last window start.

    Windows that recur earlier in the same batch come as rows without ``around``, joined to runs.
    """

    def run(batches):
        for batch in batches:
            data, ends = _joined(text_bytes(batch, text))
            hashes, around, lo, hi = anchors(data, ends, length, gram)
            number = np.searchsorted(ends, lo, "right")
            begins = np.append(0, ends[:-1])
            doc = batch.column(doc_id).to_numpy(zero_copy_only=False)[number]
            lo, hi = lo - begins[number], hi - begins[number]
            order = np.lexsort((lo, doc, around, hashes))
            alike = (hashes[order[1:]] == hashes[order[:-1]]) & (around[order[1:]] == around[order[:-1]])
            # a repeated row has its anchors at the same places; they are no repeats and count once
            copied = np.append(False, alike & (doc[order[1:]] == doc[order[:-1]]) & (lo[order[1:]] == lo[order[:-1]]))[: len(order)]
            again, kept = np.zeros(len(order), bool), np.zeros(len(order), bool)
            again[order] = np.append(False, alike)[: len(order)] & ~copied
            kept[order] = ~again[order] & ~copied
            runs = np.flatnonzero(again)
            new = np.ones(len(runs), bool)
            new[1:] = (number[runs[1:]] != number[runs[:-1]]) | (lo[runs[1:]] != hi[runs[:-1]] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(runs)) - 1 if len(runs) else first
            first, last = runs[first], runs[last]
            join = lambda a, b: pa.array(np.concatenate([a, b]))
            yield pa.RecordBatch.from_arrays(
                [
                    join(hashes[kept].view(np.int64), hashes[first].view(np.int64)),
                    pa.array(
                        np.concatenate([around[kept].view(np.int64), np.zeros(len(first), np.int64)]),
                        mask=np.append(np.zeros(int(kept.sum()), bool), np.ones(len(first), bool)),
                    ),
                    join(doc[kept], doc[first]),
                    join(lo[kept], lo[first]),
                    join(hi[kept], hi[last]),
                ],
                names=ANCHOR.names,
            )

    return docs.select(doc_id, text).mapInArrow(run, ANCHOR)


POSITION = StructType([StructField(n, LongType()) for n in ("doc", "at", "half", "rest")])


def position_ranks(docs: DataFrame, doc_id: str, text: str, windows: str, length: int) -> DataFrame:
    """The positions in each document's ``windows`` with the ranks of the two halves that follow."""
    half = -(-length // 2)

    def run(batches):
        for batch in batches:
            out = []
            ids = batch.column(doc_id).to_pylist()
            for doc, value, spans in zip(ids, text_bytes(batch, text), batch.column(windows).to_pylist()):
                hashes = gram_hashes(np.frombuffer(value, np.uint8), half).view(np.int64)
                at = np.unique(np.concatenate([np.arange(s["lo"], s["hi"] + 1) for s in spans]))
                out.append([np.full(len(at), doc), at, hashes[at], hashes[at + length - half]])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=POSITION.names)

    return docs.select(doc_id, text, windows).mapInArrow(run, POSITION)


def with_numbers(docs: DataFrame, doc_id: str, text: str, number: str) -> DataFrame:
    """``docs`` with a whole ``number`` that ascends with the id and is the same only for rows with equal id and text.

    Ids that are unique whole numbers serve as they are.  Otherwise the distinct pairs of id and text are numbered, those without
    id last.
    """
    if isinstance(docs.schema[doc_id].dataType, IntegralType):
        repeated = docs.groupBy(doc_id).agg(F.count(F.lit(1)).alias("_rows")).where(F.col(doc_id).isNull() | (F.col("_rows") > 1))
        if repeated.isEmpty():
            return docs.withColumn(number, F.col(doc_id).cast("long"))
    none, name, content = (unused(docs, c) for c in ("no_id", "own_id", "content"))
    marked = docs.withColumns({none: F.col(doc_id).isNull(), name: F.col(doc_id), content: F.xxhash64(text)})
    marked = stored(marked, "repeated-ids")
    pairs = marked.groupBy(none, name, content).agg(F.count(F.lit(1)).alias("_held"))
    pairs = pairs.withColumns({"_all": F.lit(0), "_one": F.lit(1).cast("long")})
    numbered = running_total(pairs, "_all", [none, name, content], "_one", number)
    numbered = stored(numbered.select(name, content, "_held", number), "document-numbers")
    return stored(look_up(marked, numbered, [name, content], "_held").select(*docs.columns, number), "numbered-documents")


def repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Starts of strings of ``length`` bytes that also start earlier, as runs (``doc``, ``lo``, ``hi``).

    ``doc_id`` is a whole number without nulls.
    """
    place = lambda at: F.struct("doc", at)
    around = Window.partitionBy("gram", "around")
    same = Window.partitionBy("gram")
    found = (
        anchor_rows(docs.where(F.octet_length(text) >= length), doc_id, text, length, gram)
        .repartition("gram")
        .withColumn("first", F.min(place("lo")).over(around) == place("lo"))
        .withColumn("varied", F.min("around").over(same) != F.max("around").over(same))
        .where("around IS NULL OR NOT first OR varied")
    )
    found = stored(found.select("doc", "lo", "hi", (F.col("around").isNotNull() & F.col("first")).alias("first")), "repeated-anchors")
    spans = unused(docs, "windows")
    partly = found.where("first").groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias(spans))
    positions = position_ranks(docs.join(partly, docs[doc_id] == partly["doc"]), doc_id, text, spans, length)
    half, full = Window.partitionBy("half"), Window.partitionBy("half", "rest")
    again = (
        positions.repartition("half")
        .withColumn("first", F.min(place("at")).over(full))
        .withColumn("shared", F.count(F.lit(1)).over(half) > 1)
        .where(F.col("shared") & (F.col("first") != place("at")))
        .select("doc", F.col("at").alias("lo"), F.col("at").alias("hi"))
    )
    again = stored(again, "repeated-positions")
    return found.where("NOT first").select("doc", "lo", "hi").unionByName(again)


def cut(text: bytes, runs: list[dict], length: int) -> tuple[int, int, bytes]:
    """Bytes removed, maximal runs removed and what is left, given the starts of repeated strings."""
    gone = np.zeros(len(text) + 1, np.int64)
    np.add.at(gone, [r["lo"] for r in runs], 1)
    np.add.at(gone, [r["hi"] + length for r in runs], -1)
    removed = np.cumsum(gone)[:-1] > 0
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return int(removed.sum()), spans, np.frombuffer(text, np.uint8)[~removed].tobytes()


def remove_repeats(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    gram: int = GRAM,
    kept: str | None = None,
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    The earlier of two strings is the one in the document with the smaller id, or that starts first in
    the same document.  Strings are judged on the input, not on what is left, and never cross documents.
    ``kept`` names a column to return for the remaining bytes.  Null and short texts lose nothing.  Ids may
    be of any type that sorts.  Rows without id come after all others.  Rows with the same id and different texts are
    documents of their own, in a fixed order; rows that repeat both count as one document and are reported alike.
    """
    number = unused(docs, "number")
    docs = with_numbers(docs.select(doc_id, text), doc_id, text, number)
    runs = repeated_windows(docs, number, text, length, gram)
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("_runs"))
    value = docs.select(doc_id, number, F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("_text"))
    fields = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    fields += [StructField("kept_sha256", StringType())]

    def finish(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [
            (len(t), *(cut(t, r, length) if r else (0, 0, t)))
            for t, r in zip(batch.column("_text").to_pylist(), batch.column("_runs").to_pylist())
        ]
        sizes, removed, spans, left = zip(*rows)
        out = [*(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array([hashlib.sha256(x).hexdigest() for x in left])]
        return out + ([pa.array(left, pa.binary())] if kept else [])

    if kept:
        fields.append(StructField(kept, BinaryType()))
    joined = value.join(runs, value[number] == runs["doc"], "left").drop("doc", number)
    return append_columns(joined, finish, fields, drop=("_text", "_runs"))
