"""Mix sources to target weights along a low-discrepancy schedule.

Every source gets a target number of words.  The mix is a sequence of slots: the
points of the golden-ratio sequence are mapped through the cumulated targets to
sources, so every stretch of the mix holds the sources in nearly the target
proportions.  The slots of a source are ranked, and its k-th slot takes the k-th
of equally long blocks of words from the source's documents in a shuffled order;
a source that must give more words than it has is gone through again.

Per-source totals are counted before they are shuffled, and positions within a
source are running totals over range partitions, so a source that holds a third
of all documents is spread over many tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from lakestrata.llm.common import append_columns, stored, text_bytes, unused, with_row_ids
from lakestrata.operators.running import running_total

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 8_192
GOLDEN = 0.6180339887498949


def with_sizes(docs: DataFrame, text: str = "text", size: str = "size", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the number of words between ASCII white space; none for a null text."""

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([len(t.split()) if t else 0 for t in text_bytes(batch, text)], pa.int64())]

    return append_columns(docs, count, [StructField(size, LongType())], drop)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Targets per source as (``source``, ``source_no``, ``source_size``, ``target``) from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn.  The targets add up to all words
    there are; none exceeds ``most_repeats`` times its source, and what it would have had beyond that
    goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(turn, F.col("source_no") % len(weights)))
        .withColumn("most", F.col("source_size") * float(most_repeats))
    )
    sources = stored(sources, "mix-sources")
    share = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * share
        s = sources.select(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("most"))).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        new = (s["words"] - (s["used"] or 0.0)) / s["weight"] if s["weight"] else share
        if new <= share:
            break
        share = new
    target = F.least(F.col("most"), F.col("weight") * share)
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The schedule as (``slot``, ``source_no``, ``block``, ``n_blocks``): which source's which block comes when.

    A source whose share is too small for any point of the sequence still gets one slot.
    """
    spark = targets.sparkSession
    wanted = targets.where("target >= 0.5")
    total = wanted.agg(F.sum("target")).first()[0] or 0.0
    count = max(1, round(total / block_words))
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    low = F.coalesce(F.sum("target").over(before), F.lit(0.0)) / (total or 1.0)
    shares = wanted.select("source_no", low.alias("low"), (low + F.col("target") / (total or 1.0)).alias("high"))
    # both sides name the cells of a grid as fine as the slots, so a point meets its source by equality
    cell = lambda x: F.least(F.floor(x * count), F.lit(count - 1))
    cells = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    points = spark.range(count).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("point"))
    hit = (
        points.withColumn("cell", cell(F.col("point"))).join(cells, "cell")
        .where("point >= low AND point < high").select("slot", "source_no")
    )
    hit = stored(hit, "mix-slots")
    missed = shares.join(hit, "source_no", "left_anti").select(cell(F.col("low")).alias("slot"), "source_no")
    every = hit.unionByName(missed).withColumn("one", F.lit(1).cast("long"))
    ranked = running_total(every, "source_no", ["slot"], "one", "rank")
    blocks = every.groupBy("source_no").agg(F.count(F.lit(1)).alias("n_blocks"))
    return ranked.join(blocks, "source_no").select("slot", "source_no", (F.col("rank") - 1).alias("block"), "n_blocks")


def schedule(
    docs: DataFrame,
    row: str = "row",
    order: tuple[str, ...] = ("doc_id", "size"),
    weights: tuple[int, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """The mix, and the targets it follows, from documents with a unique ``row``, ``source`` and ``size``.

    The mix has one row per piece of a document: ``slot``, ``row``, ``round`` (0 for the first time
    the document is used), ``first_word`` and ``n_words``.  Documents are shuffled by a hash of the columns in
    ``order``, so the same ones give the same mix.  Those without words take no part.  An empty table gives an empty mix.
    """
    targets = source_targets(docs, weights, most_repeats)
    plan = slots(targets, block_words)
    rows = docs.where("size > 0").select(
        F.col(row).alias("_row"), F.xxhash64(*order, F.lit(seed)).alias("_order"), "source", "size"
    )
    rows = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.select("_row", "_order", "size", "source_no", "source_size", F.round("target").cast("long").alias("target"))
    rows = running_total(rows, "source_no", ["_order", "_row"], "size", "upto")

    n_blocks = plan.where("block = 0").select("source_no", "n_blocks")
    edge = lambda block: F.when(block >= F.col("n_blocks"), F.col("target")).otherwise(
        F.floor(F.col("target") / F.col("n_blocks") * block)
    )
    near = lambda word: F.floor(word / (F.col("target") / F.col("n_blocks")))
    start = F.col("upto") - F.col("size") + F.col("round") * F.col("source_size")
    end = F.least(F.col("target"), F.col("start") + F.col("size"))
    pieces = (
        rows.join(n_blocks, "source_no")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats))))
        .withColumn("start", start).withColumn("end", end).where("start < end")
        .withColumn("block", F.explode(F.sequence(
            F.greatest(near(F.col("start")) - 1, F.lit(0)), F.least(near(F.col("end")) + 1, F.col("n_blocks") - 1)
        )))
        .withColumn("from", F.greatest("start", edge(F.col("block"))))
        .withColumn("to", F.least("end", edge(F.col("block") + 1)))
        .where("from < to")
    )
    mix = pieces.join(plan.drop("n_blocks"), ["source_no", "block"]).select(
        "slot", F.col("_row").alias(row), "round",
        (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"),
    )
    return mix, targets


def words_taken(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, its source's ``target``, the words ``taken`` from it and ``first_slot``.

    ``first_slot`` is where the mix first uses the document; null if it never does.  Null and empty texts have size 0
    and give nothing; documents without a source form one of their own.  Repeated rows and rows without id
    each count for themselves.
    """
    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"))
    sizes = with_row_ids(stored(with_sizes(read, drop=("text",)), "mix-sizes"), "row", "mix-sizes")
    mix, targets = schedule(sizes, **options)
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    per_source = targets.withColumnRenamed("source", "_source")
    return (
        sizes.join(per_source, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "row", "left")
        .select(
            F.col("doc_id").alias(doc_id), "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot",
        )
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix with the columns they had, once for each time the mix uses them, in the order of its slots.

    Documents stay whole: where a source's last round ends inside a document, it is used if at least half
    of its words are taken.  Repeated rows and ids are kept apart.  Documents without words are not used.  The mix is
    drawn up from sizes alone; texts move once to their slots and once into order.
    """
    row, slot = unused(docs, "mix_row"), unused(docs, "mix_slot")
    rows = with_row_ids(docs, row, "mix-documents")
    read = rows.select(F.col(row).alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"))
    sizes = stored(with_sizes(read, drop=("text",)), "mix-sizes")
    mix, _ = schedule(sizes, **options)
    used = mix.groupBy("row", "round").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("slot"))
    used = used.join(sizes.select("row", "size"), "row").where("taken * 2 >= size")
    used = stored(used.select(F.col("row").alias(row), F.col("slot").alias(slot)), "mix-used")
    placed = rows.join(used.hint("merge"), row)
    return placed.repartitionByRange(slot).sortWithinPartitions(slot).select(*docs.columns)
