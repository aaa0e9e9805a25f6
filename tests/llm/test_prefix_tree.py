"""The tree of shared beginnings against a plain walk over every prefix, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lakestrata.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string, cell int"


def plain_tree(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    out = set()
    for node, own in members.items():
        under = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(node))
        out.add((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own),
            sum(n[:-1] == node and n != () for n in members), sum(n not in inner for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def made_up_talks(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats that share beginnings of all lengths; some are copies, one is much longer than the others."""
    rng = random.Random(seed)
    talks: dict[int, list[tuple[str, str]]] = {}
    ids = rng.sample(range(1, 400), 70)
    for c in ids:
        known = talks[rng.choice(list(talks))] if talks and rng.random() < 0.8 else []
        kept = known[: rng.randrange(len(known) + 1)] if rng.random() < 0.7 else known
        new = [(rng.choice(["user", "bot", ""]), rng.choice(["", "hi", "ok é", "why?"])) for _ in range(rng.randrange(6))]
        talks[c] = kept + new
    talks[ids[5]] = talks[ids[4]] + [("user", f"part {i}") for i in range(60)]
    return talks


@pytest.mark.parametrize("block", [1, 4, 7])
def test_equals_plain_walk(spark, block):
    talks = made_up_talks(block)
    rows = []
    for c, talk in talks.items():
        # numbers with gaps; the first one missing
        rows += [(c, 3 * i if i else None, r or None, t or None, "clash", 1) for i, (r, t) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "belongs to none", "", 1))
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    got = [tuple(r) for r in prefix_tree(turns, ids, block=block).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(talks)


def test_many_copies_repeated_turns_and_nothing(spark):
    same = [("user", "hello"), ("user", "hello")]
    talks = {c: same for c in range(12_000)} | {20_000: []}
    rows = [(c, 1, *t, None, None) for c, talk in talks.items() for t in talk]
    got = prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(20_000,)], "conv_id long"))
    assert {tuple(r) for r in got.collect()} == plain_tree(talks)
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
