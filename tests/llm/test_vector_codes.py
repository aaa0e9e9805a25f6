"""Vector codes against plain k-means over whole numbers, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakestrata.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, code string, near int"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    """Every part compared with every entry in every round."""
    ids = sorted(vectors)
    whole = np.array([[math.floor(1024 * x) for x in vectors[i]] for i in ids])
    cut = whole.reshape(len(ids), parts, -1)
    books = [[list(map(int, cut[i, p])) for i in range(min(entries, len(ids)))] for p in range(parts)]

    def nearest(p: int, value) -> tuple[int, int]:
        return min((sum((int(a) - b) ** 2 for a, b in zip(value, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = [nearest(p, v)[1] for v in cut[:, p]]
            for k in set(own):
                members = [v for v, o in zip(cut[:, p], own) if o == k]
                books[p][k] = [int(sum(map(int, c))) // len(members) for c in zip(*members)]
    found = {}
    for i, v in zip(ids, cut):
        best = [nearest(p, v[p]) for p in range(parts)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best))
    return found, np.array(books)


@pytest.fixture(scope="module")
def vectors() -> dict[int, list[float]]:
    """Clusters, copies, and vectors on a coarse grid whose distances tie often."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8)) / 4
    own = [centres[k % 12] + rng.normal(size=8) / 20 for k in range(300)]
    own += [centres[0]] * 60 + [np.round(v * 4) / 4 for v in own[:140]]
    return {int(i): [float(np.float32(x)) for x in v] for i, v in zip(rng.permutation(5000), own)}


@pytest.mark.parametrize("entries,closest", [(40, 12), (40, 2), (3, 12), (1, 12), (1000, 5)])
def test_equals_plain_k_means(spark, vectors, entries, closest):
    bad = [(9001, None, 1), (9002, [0.1] * 7 + [None], 1), (9003, [float("nan")] * 8, 2), (9004, [float("-inf")] * 8, 2), (9005, [0.5] * 4, 2)]
    rows = [(i, v, i % 3, "clash", 7) for i, v in vectors.items()] + [(*b, None, None) for b in bad]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coded, books = V.compress(df, parts=4, entries=min(entries, 256), rounds=4, closest=closest)
    want, want_books = plain_codes(vectors, 4, min(entries, 256), 4)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert (books == want_books).all()
    back = {r.vec_id: r.embedding for r in V.restored(coded, books).collect()}
    for i, v in vectors.items():
        gaps = [math.floor(1024 * a) - round(1024 * b) for a, b in zip(v, back[i])]
        assert sum(g * g for g in gaps) == want[i][1]


def test_repeated_rows_and_large_components(spark):
    vectors = {1: [0.0, 1e5, -1e5, 3.0], 2: [0.5, 1e5, 9e4, 3.0], 3: [7.0, -1e5, -1e5, 2.0]}
    rows = [(i, v, None, None, None) for i, v in vectors.items()]
    coded, _ = V.compress(spark.createDataFrame(rows, SCHEMA), entries=2, rounds=1)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == plain_codes(vectors, 4, 2, 1)[0]
    coded, _ = V.compress(spark.createDataFrame(rows * 2, SCHEMA), entries=6, rounds=2)
    assert sorted(r.error for r in coded.collect()) == [0] * 6


def test_no_vectors(spark):
    coded, books = V.compress(spark.createDataFrame([(1, None, 1, None, None)], SCHEMA))
    assert coded.count() == 0 and books.size == 0
    assert V.books_digest(books) == V.books_digest(np.zeros((4, 0, 0), np.int64))
