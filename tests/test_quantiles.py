import random

import numpy as np

from shopscope.functions.quantiles import exact_percentiles, ordinal_rank


def test_ordinal_rank_matches_brute_force_with_a_hot_value(spark):
    rng = random.Random(7)
    # A third of the rows share one value; ties are broken by id.
    rows = [(g, 1.0 if i % 3 == 0 else float(rng.randint(0, 50)), f"id{i:04d}") for i in range(900) for g in ["a"]]
    rows += [("b", float(rng.randint(0, 5)), f"id{i:04d}") for i in range(120)]
    df = spark.createDataFrame(rows, "g string, v double, id string")
    got = {(r.g, r.id): r.rank for r in ordinal_rank(df, ["g"], ["v", "id"]).collect()}
    for g in ("a", "b"):
        ordered = sorted((v, i) for gg, v, i in rows if gg == g)
        for k, (_, i) in enumerate(ordered, start=1):
            assert got[(g, i)] == k


def test_exact_percentiles_match_numpy_linear(spark):
    rng = random.Random(11)
    rows = [("x", float(rng.choice([1, 1, 1, 2, 3, 5, 8, 13]) + rng.random() * (i % 2))) for i in range(501)]
    rows += [("y", float(v)) for v in [4, 1, 3, 2]] + [("z", 7.0)] + [("n", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.2, 0.25, 0.5, 0.8, 1.0]
    got = {(r.g, round(r.q, 6)): r.value for r in exact_percentiles(df, "v", qs, ["g"]).collect()}
    for g in ("x", "y", "z"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for q in qs:
            assert abs(got[(g, q)] - float(np.quantile(vals, q))) < 1e-9
    assert not any(k[0] == "n" for k in got)


def test_exact_percentiles_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 30, 40]], "v double")
    got = exact_percentiles(df, "v", [0.5]).first()
    assert got.value == 25.0 and got.n == 4
