"""Benchmark decontamination: find test passages in training documents and drop the documents that hold them.

Each Arrow batch of documents is a shard with its own suffix array: the
positions at which a test passage could start, sorted by the words that follow.
Every suffix of every test item is looked up there by binary search, which gives
all its verbatim occurrences; occurrences that continue each other are joined to
the longest match.  Documents stay in their tasks, nothing is shuffled.

The test items travel to the tasks in blocks of about ``BLOCK_BYTES``, each broadcast once, so a
large benchmark suite is searched block by block against all documents and never held whole in one process.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakestrata.llm.common import append_columns, text_bytes, unused, words

WINDOW = 10
BLOCK_BYTES = 8_000_000

MATCH = StructType([
    StructField("item_id", StringType()),
    StructField("item_word", LongType()),
    StructField("doc_word", LongType()),
    StructField("n_words", LongType()),
])


class TestSuffixes:
    """A block of test items as the sorted lookup keys of all their windows."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window = window
        self.item_ids = [i for i, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        low, high, item, start, length = [], [], [], [], []
        for n, (_, item_words) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in item_words]
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                key = ids[at : at + size]
                low.append(key + [0] * (window - size))
                high.append(key + [2**32 - 1] * (window - size))
                item.append(n)
                start.append(at)
                length.append(size)
        self.low, self.high = (sort_keys(np.array(k, np.uint32).reshape(-1, window)) for k in (low, high))
        self.item, self.start, self.length = (np.array(x, np.int64) for x in (item, start, length))


def sort_keys(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * ids.shape[1]}").ravel()


def suffix_array(ids: np.ndarray, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by their next ``window`` words, and those words as sort keys.

    Word number 0 is a word that no test item has.  A position with one among its next
    ``shortest`` words cannot start a match and is left out.
    """
    blocked = np.where(ids == 0, np.arange(len(ids)), len(ids))
    at = np.flatnonzero(np.minimum.accumulate(blocked[::-1])[::-1] - np.arange(len(ids)) >= shortest)
    keys = sort_keys(np.lib.stride_tricks.sliding_window_view(np.append(ids, np.zeros(window, np.uint32)), window)[at])
    order = np.argsort(keys, kind="stable")
    return at[order], keys[order]


def longest_matches(docs: list[list[bytes]], tests: TestSuffixes) -> tuple[np.ndarray, ...]:
    """Maximal verbatim matches as arrays: document, item, first word in the item, in the document, words."""
    none = (np.zeros(0, np.int64),) * 5
    if not len(tests.item):
        return none
    sizes = np.fromiter(map(len, docs), np.int64, len(docs)) + 1  # a zero after each document ends its suffixes
    starts = np.cumsum(sizes) - sizes
    ids = np.fromiter(
        map(tests.vocabulary.get, chain.from_iterable(chain(d, (None,)) for d in docs), repeat(0)),
        np.uint32,
        int(sizes.sum()),
    )
    positions, keys = suffix_array(ids, tests.window, int(tests.length.min()))
    first, last = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    counts = last - first
    if not counts.sum():
        return none
    found = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    place, item, offset = positions[first[found] + nth], tests.item[found], tests.start[found]
    order = np.lexsort((place, place - offset, item))
    place, item, offset, found = place[order], item[order], offset[order], found[order]
    new = np.ones(len(place), bool)
    new[1:] = (item[1:] != item[:-1]) | (place[1:] - offset[1:] != place[:-1] - offset[:-1]) | (np.diff(place) != 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(place)) - 1
    doc = np.searchsorted(starts, place[begin], "right") - 1
    return (
        doc, item[begin], offset[begin], place[begin] - starts[doc],
        place[end] + tests.length[found[end]] - place[begin],
    )


def _blocks(items: DataFrame, item_id: str, text: str, window: int, block_bytes: int) -> Iterator[TestSuffixes]:
    block: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for key, value in items.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        block.append((key, words(bytes(value) if value else None)))
        size += len(value or b"")
        if size >= block_bytes:
            yield TestSuffixes(block, window)
            block, size = [], 0
    yield TestSuffixes(block, window)


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    matches: str = "matches",
    n_words: str = "n_words",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document its number of words and its longest verbatim matches with test items.

    A match is at least ``window`` consecutive words of an item, or the whole item if that is
    shorter; ``matches`` lists item, first word in item and document, and length.  Null and empty
    texts have no words and no matches, on either side.  Repeated documents are each reported;
    items that share an id count as one item.  An empty item table gives no matches.  An existing
    column named like a result is replaced.
    """
    out, earlier = docs, None
    for block in _blocks(items, item_id, item_text, window, block_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        del block

        def search(batch: pa.RecordBatch, sent: Broadcast[TestSuffixes] = sent) -> list[pa.Array]:
            tests = sent.value
            split = [words(t) for t in text_bytes(batch, text)]
            doc, item, item_word, doc_word, length = longest_matches(split, tests)
            order = np.argsort(doc, kind="stable")
            ids = pa.array([tests.item_ids[i] for i in item[order]], pa.string())
            rows = pa.StructArray.from_arrays(
                [ids, *(pa.array(x[order], pa.int64()) for x in (item_word, doc_word, length))],
                names=MATCH.names,
            )
            offsets = np.searchsorted(doc[order], np.arange(len(split) + 1)).astype(np.int32)
            return [
                pa.array([len(s) for s in split], pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), rows),
            ]

        now = unused(out, matches) if earlier else matches
        out = append_columns(out, search, [StructField(n_words, LongType()), StructField(now, ArrayType(MATCH))])
        if earlier:
            out = out.withColumn(matches, F.concat(F.col(matches), F.col(now))).drop(now)
        earlier = now
    return out


def words_hit(matches: Column) -> Column:
    """Number of document words inside any match, overlaps counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_word"].alias("start"), (m["doc_word"] + m["n_words"]).alias("end")
    )))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(
        spans,
        zero,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["hit"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("hit"),
        ),
        lambda acc: acc["hit"],
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, with the columns they had, that share no passage with a test item."""
    matches, n_words = unused(docs, "matches"), unused(docs, "n_words")
    found = find_matches(docs, items, text, matches=matches, n_words=n_words, **options)
    return found.where(F.size(matches) == 0).select(*docs.columns)
