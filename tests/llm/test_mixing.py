import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.llm import mixing
from shopscope.llm.mixing import draw_mix, plan_mix, source_targets, split_quotas


def targets(spark, sizes, weights):
    """Targets by source; the last source has no name."""
    rows = [(None if i == len(sizes) - 1 else f"s{i}", n) for i, n in enumerate(sizes)]
    found = source_targets(spark.createDataFrame(rows, "source string, words long"), weights).collect()
    return [r["target"] for r in sorted(found, key=lambda r: r["place"])]


def test_targets_reshare_what_full_sources_leave(spark):
    assert targets(spark, [10, 100, 100], (3, 1, 2)) == pytest.approx([20, 295 / 3, 590 / 3])
    assert targets(spark, [100, 100], (1,)) == [150, 150]
    assert targets(spark, [5, 0], (1,)) == [7.5, 0]
    assert targets(spark, [0, 0], (1,)) == [0, 0]


def test_splitting_tree_keeps_exact_quotas():
    quotas = np.array([1000, 7, 0, 333])
    shards = np.array(list(split_quotas(quotas, 10, np.random.default_rng(1))))
    assert shards.shape == (10, 4) and (shards.sum(0) == quotas).all() and set(shards.sum(1)) == {134}


def test_mix_meets_its_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    planned = plan_mix(docs).select("doc_id", "source", "mix_size", "mix_source_size", "mix_target", F.size("mix_shards").alias("copies"))
    rows = planned.collect()
    assert sorted(rows) == sorted(plan_mix(docs.repartition(7)).select(*planned.columns[:5], F.size("mix_shards").alias("copies")).collect())
    sizes = {r["doc_id"]: len((r["text"] or "").encode().split()) for r in docs.collect()}
    taken, target = {}, {}
    for r in rows:
        assert r["mix_size"] == sizes[r["doc_id"]] and r["copies"] <= 2
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["mix_size"]
        target[r["source"]] = r["mix_target"]
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 5 for s in taken)


def test_drawn_mix_has_each_copy_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    mixed = draw_mix(docs, shards=4)
    assert mixed.columns == docs.columns
    copies = {r["doc_id"]: r["n"] for r in plan_mix(docs, shards=4).select("doc_id", F.size("mix_shards").alias("n")).collect()}
    drawn = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert drawn == {k: n for k, n in copies.items() if n}


def test_shards_are_even_and_hold_their_own_copies(spark):
    rows = [(i, "w " * (5 + i % 7), "big" if i % 10 else f"small {i % 300}") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = plan_mix(docs, shards=8).select("doc_id", F.explode("mix_shards").alias("shard"))
    mixed = draw_mix(docs, shards=8).select("doc_id", F.spark_partition_id().alias("shard"))
    assert sorted(planned.collect()) == sorted(mixed.collect())
    counts = [r["count"] for r in mixed.groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) < 1.1 * min(counts)


def test_more_sources_than_places_in_the_tree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "POOLS", 4)
    docs = spark.createDataFrame([(i, "a b c d", f"site {i % 50}") for i in range(2000)], "doc_id long, text string, source string")
    sources = plan_mix(docs).groupBy("source").agg(F.sum(F.col("mix_size") * F.size("mix_shards")).alias("taken"), F.first("mix_target").alias("target")).collect()
    assert len(sources) == 50 and all(abs(r["taken"] - r["target"]) <= 4 for r in sources)


def test_large_plans_are_joined_by_a_shuffle(spark, odd_docs):
    small, large = (plan_mix(odd_docs, broadcast_cells=n).select("doc_id", "mix_size", "mix_target", "mix_shards") for n in (10**6, 0))
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", i, i, i, i) for i in range(40)], "doc_id long, text string, source string, _source long, _block long, _at long, mix_size long")
    mixed = draw_mix(docs)
    assert mixed.columns == docs.columns and all(r["_source"] == r["_at"] == r["mix_size"] == r["doc_id"] for r in mixed.collect())
    assert mixed.count() == 60


def test_odd_rows(odd_docs):
    rows = plan_mix(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r["mix_source_size"] is not None for r in rows)
    assert draw_mix(odd_docs).columns == odd_docs.columns
    assert plan_mix(odd_docs.limit(0)).count() == 0 and draw_mix(odd_docs.limit(0)).count() == 0
