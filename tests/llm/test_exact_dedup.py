import hashlib
import re
from collections import defaultdict

import pytest

from shopscope.llm.exact_dedup import drop_copies, heavy_groups, mark_copies


def digest(text):
    return hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_a_plain_count(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[digest(r["text"])].append(r["doc_id"])
    rows = mark_copies(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = groups[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["keep_id"] == min((i for i in ids if i is not None), default=None)
    assert sorted(r["text_sha256"] for r in rows if r["kept"]) == sorted(groups)


def test_hot_text_takes_the_broadcast_way(spark):
    docs = spark.range(3000).selectExpr("3000 - id as doc_id", "case when id % 3 = 0 then 'common  text' else concat('text ', id) end as text")
    hashed = mark_copies(docs)
    assert hashed.where("kept").count() == 2001
    assert {r["keep_id"] for r in hashed.where("group_size = 1000").collect()} == {3}
    assert heavy_groups(hashed.select("doc_id", "text_sha256"), "text_sha256", "doc_id").first()["heavy_size"] == 1000


def test_odd_rows(odd_docs):
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 5, 6, 8, 9, 10, 11]
    assert mark_copies(odd_docs.limit(0)).count() == 0 and drop_copies(odd_docs.limit(0)).count() == 0
