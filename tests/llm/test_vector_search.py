import math

import pytest

from shopscope.llm import vector_search
from shopscope.llm.vector_search import top_k


def brute_force(rows, k, every):
    whole = []
    for i, v in rows:
        if i is not None and v is not None and all(c is not None and math.isfinite(c) for c in v):
            whole.append((i, [math.floor(1024 * c) for c in v]))
    result = []
    for at, (q, a) in enumerate(whole):
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for other, (i, b) in enumerate(whole) if other != at)[:k]
            result += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(result)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
    expected = brute_force([tuple(r) for r in rows.select("vec_id", "embedding").collect()], 10, 20)
    assert sorted(map(tuple, top_k(rows, 10, 20).collect())) == expected


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SAMPLE", 5)
    same = [(i, [0.5, -0.25]) for i in range(40)]
    odd = [(100, None), (101, [None, 1.0]), (102, [float("nan"), 1.0]), (103, [float("inf"), 1.0]), (200, []), (None, [1.0, 1.0]), (300, [3e5, -2e5]),
           (301, [3e5, 2e5]), (10, [1.0, 1.0]), (10, [0.5, -0.25]), (400, [2.0]), (401, [1.0, 1.0, 1.0])]
    rows = spark.createDataFrame([(*r, 1.0, 2) for r in same + odd], "vec_id long, embedding array<float>, far double, row int")
    assert sorted(map(tuple, top_k(rows, 3, 10).collect())) == brute_force(same + odd, 3, 10)
    assert top_k(rows.limit(0)).count() == 0
    assert top_k(rows.where("vec_id = 0"), 3, 10).count() == 0
