"""Near-duplicates by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit for each bit that more than half of its
shingles' hashes have set.  Documents whose fingerprints differ in at most
``radius`` bits are linked; linked documents form groups.

Candidate pairs come from ``2 ** (radius + 1) - 1`` tables.  Each looks at the
fingerprints through its own bit mask.  The masks are built from the non-zero
vectors of length ``radius + 1``: whichever ``radius`` bits differ, one mask leaves
them all out, so every pair within the radius meets in some table and none is missed.

Only different fingerprints are compared, so copies cost nothing.  Where many
fingerprints look alike through a mask, they are not compared pairwise: each
instead names the values half the radius around it, and those that name the same
value are linked.  The work stays in proportion to their number.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from lakestrata.llm.common import append_columns, discard, stored, text_bytes, tokens, unused, with_row_ids
from lakestrata.operators.components import min_label_components

SHINGLE = 3
RADIUS = 2
SEED = 42
#: Fingerprints that a table may hold in one bucket before they are linked by shared neighbours.
PAIRWISE = 64
_CHUNK = 500_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The text's 64-bit SimHash as an unsigned number; 0 without words.

    A text with fewer words than a shingle is one shingle.
    """
    own = tokens(text)
    if not own:
        return 0
    size = min(shingle, len(own))
    grams = map(b" ".join, zip(*(own[i:] for i in range(size))))
    count = len(own) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, out: str = "fingerprint", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add each document's fingerprint as a (signed) long."""

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        prints = [fingerprint(t, shingle) for t in text_bytes(batch, text)]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]

    return append_columns(docs, make, [StructField(out, LongType())], drop)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one leaves out any given ``radius`` of the 64 bits."""
    vectors = range(1, 2 ** (radius + 1))
    own = [vectors[i % len(vectors)] for i in np.random.default_rng(5).permutation(64)]
    return [sum(1 << i for i, m in enumerate(own) if (m & v).bit_count() % 2) for v in vectors]


def links(prints: DataFrame, radius: int = RADIUS, pairwise: int = PAIRWISE) -> DataFrame:
    """Links between different fingerprints as (``node``, ``ident``): those with a common ``ident`` belong together.

    ``prints`` has the different fingerprints in ``fingerprint``; the radius must be even.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("seen"))
        for t, m in enumerate(masks)
    ]))
    entries = prints.select("fingerprint", tables.alias("e")).select("fingerprint", "e.*")
    buckets = entries.groupBy("table", "seen").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = stored(entries.join(buckets, ["table", "seen"]), "simhash-buckets")

    few = entries.where(F.col("n") <= pairwise)
    a, b = few.alias("a"), few.select("table", "seen", F.col("fingerprint").alias("other")).alias("b")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius
    pairs = a.join(b, ["table", "seen"]).where((F.col("fingerprint") < F.col("other")) & near)
    pairs = pairs.select(F.explode(F.array("fingerprint", "other")).alias("node"), F.col("fingerprint").alias("ident"))

    many = entries.where(F.col("n") > pairwise)
    around = None
    for t, mask in enumerate(masks):
        free = [i for i in range(64) if not mask >> i & 1]
        flips = [_signed(sum(1 << i for i in c)) for k in range(radius // 2 + 1) for c in combinations(free, k)]
        named = many.where(F.col("table") == t).select(
            F.col("fingerprint").alias("node"), F.explode(F.array(*map(F.lit, flips))).alias("flip")
        )
        named = named.select("node", F.col("node").bitwiseXOR(F.col("flip")).alias("ident"))
        around = named if around is None else around.unionByName(named)
    return pairs.unionByName(around)


def near_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the document's own included.
    Null and empty texts have the fingerprint zero and are linked like others.  Repeated rows are each
    returned.  A group whose documents have no id has none either.
    """
    prints = stored(with_fingerprints(docs.select(doc_id, text), text, shingle, drop=(text,)), "simhash-prints")
    different = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    nodes = different.withColumnRenamed("fingerprint", "node")
    groups = min_label_components(links(different, radius), nodes).join(nodes, "node")
    smallest = groups.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "group_id").select("node", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("node")).select(
        doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """One document of each group, the one with the smallest id, with the columns it had.

    Repeated and missing ids are kept apart; documents without id stay only in groups where none has one.
    Groups are found without the texts, which move once, to the decision on their row.
    """
    row = unused(docs, "near_row")
    rows = with_row_ids(docs, row, "near-documents")
    own = rows.select(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.col(row).alias("row")).alias("first"), text)
    prints = stored(with_fingerprints(own, text, shingle, drop=(text,)), "simhash-prints")
    nodes = prints.groupBy("fingerprint").agg(F.min("first").alias("first")).withColumnRenamed("fingerprint", "node")
    groups = min_label_components(links(nodes.select(F.col("node").alias("fingerprint")), radius), nodes).join(nodes, "node")
    kept = groups.groupBy("group_id").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    kept = stored(kept, "near-kept")
    discard(prints)
    return rows.join(kept.hint("merge"), row, "left_semi").select(*docs.columns)
