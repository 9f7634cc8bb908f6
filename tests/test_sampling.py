from collections import Counter

from shopscope.operators import profiling as P


def _orders(spark, n):
    return spark.createDataFrame([(f"ORD{i:04d}",) for i in range(n)], "order_id string")


def test_sample_size_and_seed(spark):
    orders = _orders(spark, 50)
    a = {r.order_id for r in P.sample_orders(orders, size=10, seed=1).collect()}
    b = {r.order_id for r in P.sample_orders(orders, size=10, seed=1).collect()}
    c = {r.order_id for r in P.sample_orders(orders, size=10, seed=2).collect()}
    assert a == b and len(a) == 10 and a != c
    assert P.sample_orders(orders, size=2000, seed=1).count() == 50


def test_inclusion_is_roughly_uniform(spark):
    orders = _orders(spark, 40)
    hits = Counter()
    for seed in range(30):
        hits.update(r.order_id for r in P.sample_orders(orders, size=10, seed=seed).collect())
    # Expected 7.5 inclusions per order over 30 draws of 10 from 40.
    assert sum(hits.values()) == 300
    assert len(hits) == 40 and max(hits.values()) <= 17
