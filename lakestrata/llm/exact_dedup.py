"""Exact de-duplication through an extendible-hash index of the distinct texts.

The index lists every distinct text once, with the document that stays and the
number of copies.  It is kept as files in the cluster's shared folder, laid out
by bucket.  A bucket is a range of hash values; the directory starts with one
bucket over all values and doubles, splitting those that hold more than
``capacity`` texts, until none does; the counts of all prefixes tell at once where that ends.  Texts with the same 64-bit hash stand in
one bucket under consecutive chain numbers.  A document finds its entry as in any such
index: its hash leads through the directory to a bucket, and there to the texts with that hash.  Where
there are several, the document's bytes are compared with theirs.

Copies are counted before they are shuffled, so a text that a third of all
documents share costs one row per task.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.common import discard, stored, unused
from lakestrata.operators.joins import look_up

CAPACITY = 100_000
#: Bits of the hash that the directory may tell apart; texts beyond that chain in their bucket.
DIRECTORY_BITS = 24


def _hash(text: Column) -> Column:
    return F.xxhash64(text)


def _leaf(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - DIRECTORY_BITS)


def directory(hashes: DataFrame, hashed: str = "hash", capacity: int = CAPACITY) -> DataFrame:
    """The buckets as (``depth``, ``prefix``): the shortest hash prefixes with at most ``capacity`` rows each.

    A range of hash values that is still overfull at ``DIRECTORY_BITS`` bits stays one bucket.
    """
    leaves = hashes.groupBy(_leaf(F.col(hashed)).alias("leaf")).agg(F.count(F.lit(1)).alias("n"))
    levels = leaves.select("leaf", "n", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth"))
    prefix = F.expr(f"shiftrightunsigned(leaf, {DIRECTORY_BITS} - depth)")
    held = stored(levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("n").alias("n")), "hash-prefixes")
    # a bucket is a prefix that fits while the one a bit shorter did not
    split = held.where((F.col("n") > capacity) & (F.col("depth") < DIRECTORY_BITS))
    halves = split.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    fits = held.where((F.col("n") <= capacity) | (F.col("depth") == DIRECTORY_BITS)).select("depth", "prefix")
    return fits.where("depth = 0").unionByName(fits.join(halves, ["depth", "prefix"]))


def in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """``rows`` with the ``depth`` and ``prefix`` of the bucket that the directory names for their ``hash``."""
    depths = [r["depth"] for r in buckets.select("depth").distinct().collect()]  # at most DIRECTORY_BITS + 1
    prefixes = F.explode(F.array(*[
        F.struct(F.lit(d).alias("depth"), F.shiftrightunsigned(_leaf(F.col("hash")), DIRECTORY_BITS - d).alias("prefix"))
        for d in sorted(depths) or [0]
    ]))
    return rows.withColumn("_bucket", prefixes).select("*", "_bucket.*").drop("_bucket").join(buckets, ["depth", "prefix"])


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """Write the index of distinct texts and return it with its directory.

    Columns of the index: ``depth`` and ``prefix`` (the bucket), ``hash``, ``chain`` (1 for the first text with this
    hash), ``text_sha256``, ``keep_id`` (largest ``doc_id`` of the copies) and ``group_size``.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    groups = (
        docs.select(F.col(doc_id).alias("_id"), value.alias("_text"))
        .groupBy(_hash(F.col("_text")).alias("hash"), "_text")
        .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups = stored(groups, "distinct-texts")
    buckets = stored(directory(groups, capacity=capacity), "text-directory")
    chain = F.row_number().over(Window.partitionBy("depth", "prefix", "hash").orderBy("text_sha256"))
    index = in_buckets(groups, buckets).withColumn("chain", chain)
    index = stored(index.repartitionByRange("depth", "prefix", "hash").sortWithinPartitions("hash"), "text-index")
    discard(groups)
    return index, buckets


def _with_chains(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Documents (``id``, ``hash``, ``text``) with the ``chain`` number of their text instead of the text.

    Only texts whose hash has another text as well are compared, by their bytes.  There are hardly ever any, so
    the others' texts are not shuffled.
    """
    shared = stored(index.where("chain = 2").select("hash", F.lit(True).alias("shared")), "shared-hashes")
    asked = docs.join(shared, "hash", "left").select("id", "hash", F.when(F.col("shared"), F.col("text")).alias("text"))
    asked = stored(asked, "documents-asked")
    texts = asked.where("text IS NOT NULL").groupBy("hash", "text").agg(F.count(F.lit(1)).alias("held"))
    place = F.row_number().over(Window.partitionBy("hash").orderBy(F.sha2("text", 256)))
    texts = stored(texts.withColumn("chain", place), "chained-texts")
    return look_up(asked, texts, ["hash", "text"], "held").select("id", "hash", F.coalesce("chain", F.lit(1)).alias("chain"))


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; null counts as the empty text.  Of equal texts the document
    with the largest id stays.  Rows that repeat the id that stays are all marked as kept; a null id
    stays only where all its copies have none.  An empty table gives an empty result.
    """
    index, buckets = build_index(docs, doc_id, text, capacity)
    value = F.coalesce(F.col(text), F.lit(""))
    asked = _with_chains(docs.select(F.col(doc_id).alias("id"), _hash(value).alias("hash"), value.alias("text")), index)
    asked = stored(in_buckets(asked, buckets), "documents-placed")
    found = look_up(asked, index.withColumn("held", F.col("group_size")), ["depth", "prefix", "hash", "chain"], "held")
    return found.select(
        F.col("id").alias(doc_id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The documents that stay, with the columns they had."""
    keep = unused(docs, "keep_id")
    kept = build_index(docs, doc_id, text, capacity)[0].select(F.col("keep_id").alias(keep))
    return docs.join(kept, docs[doc_id].eqNullSafe(F.col(keep)), "left_semi")
