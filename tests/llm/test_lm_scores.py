import math
from collections import Counter

import pytest

from shopscope.llm.lm_scores import score_documents


def brute_force(texts):
    """Mean log score of each text, counted over all other texts for pairs."""
    words = [(t or "").lower().split() for t in texts]
    counts = Counter(w for ws in words for w in ws)
    total = sum(counts.values())
    pairs = Counter(p for ws in words for p in zip(ws, ws[1:]))
    result = []
    for ws in words:
        own = Counter(zip(ws, ws[1:]))
        score = math.log(counts[ws[0]] / total) if ws else None
        for (v, w), n in own.items():
            others = pairs[v, w] - n
            score += n * math.log(others / counts[v] if others else 0.4 * counts[w] / total)
        result.append((len(ws), ws and score / len(ws)))
    return result


@pytest.mark.parametrize("block_words", [1_000_000, 3_000])
def test_scores_match_brute_force(spark, data_root, block_words):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id")
    expected = brute_force([r["text"] for r in docs.collect()])
    found = score_documents(docs, block_words=block_words, partitions=7).orderBy("doc_id").collect()
    assert [r["n_words"] for r in found] == [e[0] for e in expected]
    assert [r["log_prob"] for r in found] == pytest.approx([e[1] for e in expected], rel=1e-5)


def test_rare_words_stay_apart_in_a_large_vocabulary(spark):
    """With 120,000 words that occur once or twice, a text of unseen pairs is unlikely, and each word has its own count."""
    texts = [" ".join(f"w{i}" for i in range(at, at + 1000)) for at in range(0, 120_000, 1000)]
    texts += ["w5 w70000 w9 w110000 w3", "w5 w6 w7 w8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = score_documents(docs, block_words=20_000).orderBy("doc_id").collect()
    assert [r["log_prob"] for r in found] == pytest.approx([e[1] for e in brute_force(texts)])
    assert found[-2]["log_prob"] < found[-1]["log_prob"] - 5


def test_larger_corpora_get_more_partitions(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    few, many = (score_documents(docs, partitions=3, part_words=w).orderBy("doc_id").collect() for w in (10**9, 1000))
    assert [r["log_prob"] for r in few] == pytest.approx([r["log_prob"] for r in many])


def test_odd_rows(odd_docs):
    found = score_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all((r["log_prob"] is None) == (r["n_words"] == 0) for r in found)
    assert score_documents(odd_docs.limit(0)).count() == 0
