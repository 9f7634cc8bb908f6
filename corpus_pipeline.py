"""From raw documents to a tokenised training mix, in five stages.

Each stage takes every row that the one before it kept and returns a table that is written before the
next stage reads it, so a lost executor costs at most one stage:

1. documents that the toxicity model rejects are dropped;
2. of equal texts one is kept;
3. of near copies one is kept;
4. the sources are mixed to their target weights, in random order within each output shard;
5. texts are encoded into SentencePiece ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopscope.llm import exact_dedup, mixing, pieces, simhash, toxicity
from shopscope.session import scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    machine = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, machine).where("toxicity < 0.5").select(docs.columns)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.draw_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encode_texts(docs, pieces.Vocabulary.load())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_equal_texts),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded mix.

    The stages' tables are written to a new folder under the cluster's shared checkpoint folder.
    """
    folder = scratch_path(spark, f"pipeline-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{i}")
            docs = spark.read.parquet(f"{folder}/{i}")
    return docs
