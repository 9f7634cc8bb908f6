import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_take_effect(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = first = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir).persist()
        assert docs.columns[:len(first.columns)] == first.columns, name
        counts.append(docs.count())
    assert docs.columns == [*first.columns, "token_ids"]
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0 and counts[4] == counts[5] > 0
