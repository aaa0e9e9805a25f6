"""The tree of beginnings that conversations share, to see what a prefix cache or a training run could save.

A node is a distinct sequence of first turns; the conversations that start with it are its members.
Conversations are compared in blocks of a few turns first.  All that enter a block with the same history form a
group.  If the whole block is the same for all of them, its turns are one step of the tree and are
never compared singly; only where members part inside a block is it taken apart turn by turn.
A ``cell`` is what results: a run of turns, often one, which the same conversations go through.

A beginning is known by a sum of hashes, one per turn, each made from the turn's content and its place.  So it is a
running total, which range partitions compute in parallel even for a conversation that holds a third of all
turns.  Texts are read once and never shuffled.

Figures of a whole subtree come from sums over members, not from walking the tree.  Every
cell belongs to its smallest conversation.  What a conversation's cells save counts for each cell that
it goes through; only its own cells above are taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import discard, stored
from lakestrata.operators.joins import look_up
from lakestrata.operators.running import running_total

BLOCK = 4
HASH = "decimal(38,0)"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _number(text: Column) -> Column:
    """A 96-bit hash as a decimal number, of which a thousand million fit a sum."""
    digest = F.md5(text)
    half = lambda at: F.conv(F.substring(digest, at, 12), 16, 10).cast("decimal(15,0)")
    return (half(1) * F.lit(2**48).cast("decimal(15,0)") + half(13)).cast(HASH)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast(HASH), lambda total, x: (total + x).cast(HASH))


def turn_blocks(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Blocks of turns as (``conv``, ``at``, ``before``, ``after``, ``turns``) from (``conv``, ``turn``, ``content``, ``size``).

    ``before`` and ``after`` name the conversation's beginning up to the block and with it; ``turns`` has each
    turn's ``depth`` (from 1), ``size`` and ``hash``.
    """
    ranked = running_total(turns.withColumn("one", F.lit(1).cast("long")), "conv", ["turn", "content"], "one", "depth")
    ranked = ranked.withColumn("hash", _number(F.concat_ws(":", "depth", "content")))
    blocks = ranked.groupBy("conv", F.floor((F.col("depth") - 1) / block).alias("at")).agg(
        F.sum("hash").cast(HASH).alias("own"), F.array_sort(F.collect_list(F.struct("depth", "size", "hash"))).alias("turns")
    )
    summed = running_total(blocks, "conv", ["at"], "own", "after")
    return summed.select("conv", "at", (F.col("after") - F.col("own")).cast(HASH).alias("before"), "after", "turns")


def _memberships(blocks: DataFrame) -> DataFrame:
    """Which conversation goes through which cell: (``conv``, ``above``, ``cell``, ``turns``)."""
    groups = blocks.groupBy("at", "before").agg(
        F.count(F.lit(1)).alias("held"), (F.min("after") == F.max("after")).alias("alike")
    )
    groups = stored(groups, "sibling-blocks")
    turn = lambda t: F.struct(t["depth"].alias("depth"), t["size"].alias("size"))
    upto = lambda n: (F.col("before") + _sum(F.transform(F.slice("turns", 1, n), lambda t: t["hash"]))).cast(HASH)
    whole = F.array(F.struct(F.col("before").alias("above"), F.col("after").alias("cell"), F.transform("turns", turn).alias("turns")))
    single = F.transform("turns", lambda t, i: F.struct(
        upto(i).alias("above"), upto(i + 1).alias("cell"), F.array(turn(t)).alias("turns")
    ))
    cells = F.explode(F.when(F.col("alike"), whole).otherwise(single))
    return look_up(blocks, groups, ["at", "before"], "held").select("conv", cells.alias("c")).select("conv", "c.*")


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one cell as one row: the first conversation and all of them as text."""
    for batch in batches:
        out: list[tuple] = []
        for cell, conv in zip(batch.column("cell").to_pylist(), batch.column("conv").to_pylist()):
            if out and out[-1][0] == cell:
                out[-1][2].append(str(conv))
            else:
                out.append((cell, conv, [str(conv)]))
        if out:
            cells, first, ids = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells, batch.schema.field("cell").type), pa.array(first, batch.schema.field("conv").type),
                 pa.array([",".join(i) for i in ids])], names=["cell", "conv", "ids"]
            )


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per cell over its rows' texts, which arrive in order; only the running hash is held."""
    cell, running, kind = None, None, None
    for batch in batches:
        kind, done = batch.schema.field("cell").type, []
        for own, ids in zip(batch.column("cell").to_pylist(), batch.column("ids").to_pylist()):
            if running is not None and own == cell:
                running.update(b"," + ids.encode())
            else:
                if running is not None:
                    done.append((cell, running.hexdigest()))
                cell, running = own, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], names=["cell", "ends_sha256"])
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([cell], kind), pa.array([running.hexdigest()])], names=["cell", "ends_sha256"])


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids ``conv`` that end in each ``cell``, ascending and joined by commas.

    Ids are joined to long texts by all tasks first, so the one task that must hash a large cell reads few rows.
    """
    ids = ends.schema["conv"].dataType.simpleString()
    parts = ends.repartitionByRange("cell", "conv").sortWithinPartitions("cell", "conv")
    parts = parts.mapInArrow(_joined, f"cell {HASH}, conv {ids}, ids string")
    return parts.repartition("cell").sortWithinPartitions("cell", "conv").mapInArrow(_digested, f"cell {HASH}, ends_sha256 string")


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    block: int = BLOCK,
) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the textless root included.

    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (of the root: null), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes from here on), ``saved_bytes`` (from here on, the text bytes that
    members other than the first repeat) and ``ends_sha256`` (over the members that end here).

    ``turns`` has a row per turn, in order of ``turn``, missing numbers first; turns with the same number follow in
    a fixed order of their contents.  Repeated rows are turns of their own.  Null roles and texts are empty.  Rows without
    ``conv_id`` are left out.  ``conversations`` lists further ids that may have no turns.  Without any
    conversation there is no node.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    content = F.md5(F.concat(F.length(filled(role)).cast("string"), F.lit(":"), filled(role), filled(text)))
    read = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), content.alias("content"),
        F.octet_length(filled(text)).cast("long").alias("size"),
    )
    read = stored(read, "turn-hashes")
    ids = read.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).alias("conv")))
    blocks = stored(turn_blocks(read, block), "turn-blocks")
    none = F.lit(0).cast(HASH)
    root = ids.distinct().select(
        "conv", F.lit(None).cast(HASH).alias("above"), none.alias("cell"),
        F.array(F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"))).alias("turns"),
    )
    members = stored(_memberships(blocks).unionByName(root), "tree-members")
    last = blocks.groupBy("conv").agg(F.max_by("after", "at").alias("last"))
    ends = ends_digest(members.where("above IS NULL").join(last, "conv", "left").select(F.coalesce("last", none).alias("cell"), "conv"))

    # each cell with the conversation it belongs to and the bytes that its members repeat
    cells = members.groupBy("cell").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.any_value("above").alias("above"),
        F.any_value("turns").alias("turns"),
    )
    size = F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["size"])
    cells = cells.withColumn("own", (F.col("n_convs") - 1) * size).withColumn("depth", F.col("turns")[0]["depth"])
    cells = stored(running_total(cells, "conv", ["depth"], "own", "upto"), "tree-cells")
    children = cells.where("above IS NOT NULL").groupBy("above").agg(F.count(F.lit(1)).alias("n_children"))
    cells_below = cells.join(children.withColumnRenamed("above", "cell"), "cell", "left").fillna(0, ["n_children"])
    cells_below = stored(cells_below, "tree-cells")

    credit = cells_below.groupBy("conv").agg(
        F.sum("own").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf")
    )
    credit = stored(credit.join(members.groupBy("conv").agg(F.count(F.lit(1)).alias("held")), "conv"), "tree-credit")
    below = look_up(members.select("conv", "cell"), credit, ["conv"], "held").groupBy("cell").agg(
        F.sum("saved").alias("saved"), F.sum("leaf").alias("n_leaves")
    )
    parents = cells_below.where("n_children > 0").select(
        F.col("cell").alias("above"), F.col("conv").alias("parent"), F.col("n_children").alias("held")
    )
    nodes = look_up(cells_below, parents, ["above"], "held").join(below, "cell").join(ends, "cell", "left")
    nodes = stored(nodes, "tree-nodes")
    discard(read, blocks, members, cells, cells_below, credit)

    is_first, is_last = F.col("i") == 0, F.col("i") == F.size("turns") - 1
    earlier = F.aggregate(F.slice("turns", 1, F.col("i")), F.lit(0).cast("long"), lambda total, t: total + t["size"])
    return nodes.select("*", F.posexplode("turns").alias("i", "t")).select(
        F.col("conv").alias("conv_id"),
        F.col("t.depth").alias("depth"),
        F.when(is_first, F.col("parent")).otherwise(F.col("conv")).alias("parent_conv_id"),
        "n_convs",
        F.when(is_last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        F.coalesce("n_leaves", F.lit(0)).cast("long").alias("n_leaves"),
        # what the subtree's conversations save, without what this one saves above
        (F.coalesce("saved", F.lit(0)) - (F.col("upto") - F.col("own")) - (F.col("n_convs") - 1) * earlier).alias("saved_bytes"),
        F.when(is_last, F.coalesce("ends_sha256", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"),
    )
