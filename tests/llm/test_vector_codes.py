import hashlib
import math

import numpy as np
import pytest

from shopscope.llm import queries, vector_codes
from shopscope.llm.vector_codes import Tree, compress_vectors


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry; ``rows`` are (id, vector)."""
    kept = sorted((i, [math.floor(1024 * c) for c in v]) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in cut:
                own.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, found in own.items():
                book[i] = [sum(c) // len(found) for c in zip(*found)]
    best = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [(i, [b[1] for b in found], sum(b[0] for b in found)) for (i, _), found in zip(kept, best)], books


@pytest.mark.parametrize("kind", ["spread", "clustered", "equal"])
def test_trees_own_every_point_like_a_full_search(kind):
    rng = np.random.default_rng(1)
    points = {"spread": rng.integers(-900, 900, (700, 5)), "equal": np.full((300, 5), 7),
              "clustered": rng.integers(-9, 9, (20, 5)).repeat(40, 0) * 90 + rng.integers(-3, 3, (800, 5))}[kind]
    entries = np.vstack([points[::9][:40], points[:3], [[5000] * 5]])
    tree = Tree.build(points, leaf=16)
    expected = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
    assert (tree.codes(entries) == expected).all()
    n, total = tree.tally(entries)
    assert (n == np.bincount(expected, minlength=len(entries))).all()
    assert all((total[i] == points[expected == i].sum(0)).all() for i in range(len(entries)))


def test_tight_balls_are_owned_whole():
    points = np.vstack([np.random.default_rng(i).integers(0, 5, (500, 4)) + 1000 * i for i in range(4)])
    entries = np.array([[1000 * i] * 4 for i in range(4)])
    owners = list(Tree.build(points).owners(entries))
    assert all(isinstance(o, int) for _, o in owners) and len(owners) < 40


def test_matches_plain_rounds(spark, data_root, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 100)
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.select("vec_id", "embedding").collect()]
    found, books = compress_vectors(table, ["vec_id"], entries=40)
    expected, plain_books = plain_codes(rows, entries=40)
    assert [b.tolist() for b in books] == plain_books
    assert sorted((r["kept"]["vec_id"], r["codes"], r["error"]) for r in found.collect()) == sorted(expected)


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.25, 1.0], "x"), (1, [0.5, -0.25, 1.0], "x"), (2, None, "x"), (3, [None, 1.0, 1.0], None), (4, [float("nan")] * 3, "y"),
            (None, [0.1, 0.2, 0.3, 0.4, 0.5], None), (5, [], "y"), (6, [float("inf"), 0.0, 0.0], "y")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, label string, codes int, kept int")
    found, books = compress_vectors(table, ["vec_id", "label", "codes"])
    assert sorted((r["kept"]["vec_id"] or 0, r["error"]) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (5, 0)]
    assert [b.shape for b in books] == [(4, 2)] * 4
    nothing, none = compress_vectors(table.limit(0), ["vec_id"])
    assert nothing.count() == 0 and none == []


def test_the_query_digests_codes_and_codebooks(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    expected, books = plain_codes([(r["vec_id"], r["embedding"]) for r in table])
    labels = {r["vec_id"]: r["label"] for r in table}
    by_label = {}
    for i, _, error in expected:
        by_label[labels[i]] = by_label.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    found = {tuple(r) for r in queries.vector_code_words(spark, small_dir).collect()}
    assert found == {(i, bytes(codes).hex(), error, by_label[labels[i]], digest) for i, codes, error in expected}
