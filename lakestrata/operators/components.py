"""Connected components of members linked through shared identifiers.

The graph is bipartite: members on one side, identifiers (emails, bank
customer numbers) on the other.  Labels start as each member's own id and the
minimum label is propagated member -> identifier -> member, followed by a
pointer-jumping step (each member takes its label's label), until nothing
changes; the jumps make long chains collapse in logarithmically many rounds.  Every step is a join plus a grouped minimum with map-side combining,
so a very popular identifier is reduced before it is shuffled; each round is
checkpointed to keep the plan short.  The joins are merge joins: a broadcast would send every round's labels through the
driver, which would have to hold one per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_label_components(edges: DataFrame, nodes: DataFrame, node: str = "node", ident: str = "ident") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has columns (``node``, ``ident``); ``nodes`` lists every node,
    including nodes without edges, which form components of their own.
    Returns (``node``, ``group_id``).
    """
    e = edges.select(F.col(node).alias("n"), F.col(ident).alias("i")).distinct()
    # an identifier held by a single node links nothing; dropping those shrinks the graph to its shared part
    shared = e.groupBy("i").agg(F.count(F.lit(1)).alias("_deg")).where("_deg > 1").select("i")
    e = e.join(shared.hint("merge"), "i").checkpoint(eager=True)
    all_nodes = nodes.select(F.col(node).alias("n")).distinct()
    labels = e.select("n").distinct().withColumn("label", F.col("n")).checkpoint(eager=True)
    while True:
        ident_label = e.join(labels.hint("merge"), "n").groupBy("i").agg(F.min("label").alias("il"))
        offered = e.join(ident_label.hint("merge"), "i").groupBy("n").agg(F.min("il").alias("offer"))
        hooked = labels.join(offered.hint("merge"), "n", "left").select(
            "n",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("changed"),
        )
        # shortcut: take the label of your label (pointer jumping), so chains collapse in few rounds
        parent = hooked.select(F.col("n").alias("_p"), F.col("label").alias("_pl"))
        nxt = hooked.join(parent.hint("merge"), hooked["label"] == parent["_p"], "left").select(
            "n",
            F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"),
            (F.col("changed") | (F.col("_pl") < F.col("label"))).alias("changed"),
        ).checkpoint(eager=True)
        changed = nxt.where("changed").limit(1).count()
        labels = nxt.drop("changed")
        if changed == 0:
            break
    out = all_nodes.join(labels.hint("merge"), "n", "left").select(
        F.col("n").alias(node), F.coalesce(F.col("label"), F.col("n")).alias("group_id")
    )
    return out
