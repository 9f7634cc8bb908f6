import numpy as np
from pyspark.sql import functions as F

from shopscope.llm.toxicity import bag, fit_machine, held_out, score_toxicity, train


def test_learns_a_pair_that_single_weights_miss():
    """Either word alone is harmless and both together are not; invented words."""
    texts = ["blorp here", "zindle here", "nothing here", "blorp zindle here"] * 50
    bags = [bag(t) for t in texts]
    machine = fit_machine(np.concatenate(bags), np.array([len(b) for b in bags]), np.array([0, 0, 0, 1] * 50), steps=600, penalty=1e-5)
    scores = machine.scorer()(texts[:4])
    assert (scores[:3] < 0.5).all() and scores[3] > 0.5


def test_margin_sums_all_weights_and_pairs():
    """The fast formula against a plain sum over every term and every pair of terms; invented words."""
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice([f"{c}word{c}" for c in "abcdefghijkl"], 6)) for _ in range(300)]
    labels = np.array([int("aworda" in t and "bwordb" in t) for t in texts])
    bags = [bag(t) for t in texts]
    machine = fit_machine(np.concatenate(bags), np.array([len(b) for b in bags]), labels, evidence=0.0, steps=50)
    place = {b: i for i, b in enumerate(machine.buckets.tolist())}
    for text, score in zip(texts[:20], machine.scorer()(texts[:20])):
        terms = [place[b] for b in bag(text) if b in place]
        assert len(terms) == len(bag(text))
        pairs = sum(float(machine.factors[i] @ machine.factors[j]) for i in terms for j in terms if i < j)
        assert abs(np.log(score / (1 - score)) - (machine.bias + sum(machine.weights[i] for i in terms) + pairs)) < 1e-3


def test_every_telling_term_counts():
    """Three hundred insults, each in a few texts; invented words."""
    texts = [f"insult{i % 300} plain{i % 7}" for i in range(6000)] + [f"word{i % 300} plain{i % 7}" for i in range(6000)]
    bags = [bag(t) for t in texts]
    machine = fit_machine(np.concatenate(bags), np.array([len(b) for b in bags]), np.repeat([1, 0], 6000))
    assert len(machine.buckets) >= 600 and (machine.scorer()(["insult7", "word7"]) > 0.5).tolist() == [True, False]


def test_held_out_labels_are_predicted(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = score_toxicity(docs, train(docs, labels), keep=["doc_id"]).join(labels.where(held_out(F.col("doc_id"))), "doc_id").toPandas()
    toxic = scored["toxic"] == 1
    assert (scored["toxicity"][toxic] >= 0.5).mean() > 0.9 and (scored["toxicity"][~toxic] >= 0.5).mean() < 0.01


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (6, None), (8, 1), (8, 0)], "doc_id long, toxic int")
    scored = score_toxicity(odd_docs, train(odd_docs, labels))
    assert scored.columns == [*odd_docs.columns, "toxicity"]
    assert scored.where("toxicity between 0 and 1").count() == odd_docs.count()
    unlabelled = score_toxicity(odd_docs, train(odd_docs, labels.limit(0)))
    assert {r["toxicity"] for r in unlabelled.collect()} == {0.5}
    assert score_toxicity(odd_docs.limit(0), train(odd_docs.limit(0), labels)).count() == 0
