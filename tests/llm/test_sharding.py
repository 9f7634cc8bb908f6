from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shopscope.llm import queries
from shopscope.llm.sharding import read_shards, shard_of, write_shards


def shuffled(spark, docs, folder, **options):
    write_shards(docs, str(folder), **options)
    return read_shards(spark, str(folder), docs.schema)


def test_every_odd_row_gets_one_slot(spark, odd_docs, tmp_path):
    found = shuffled(spark, odd_docs, tmp_path / "odd", shards=3, bucket=50_000).collect()
    assert Counter(r["record"] for r in found) == Counter(odd_docs.collect())
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in found if r["record"]["doc_id"] is None}) == 1
    assert shuffled(spark, odd_docs.limit(0), tmp_path / "empty").count() == 0


def test_a_hot_key_spreads_over_buckets(spark, tmp_path):
    """A third of all rows share id and text: they fill one shard, but no bucket holds much more than its size."""
    rows = spark.range(0, 3000, 1, 4).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"), F.lit("x" * 92).alias("text"))
    rows.write.parquet(str(tmp_path / "rows"))
    write_shards(spark.read.parquet(str(tmp_path / "rows")), str(tmp_path / "hot"), shards=4, bucket=10_000)
    buckets = spark.read.parquet(str(tmp_path / "hot")).groupBy("shard", "bucket").count().collect()
    assert sum(r["count"] for r in buckets) == 3000 and max(r["count"] for r in buckets) < 160


def test_order_is_seeded_and_not_the_input_order(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))

    def order(name, seed):
        found = shuffled(spark, rows, tmp_path / name, shards=2, bucket=4000, seed=seed)
        return [r["record"]["doc_id"] for r in found.orderBy("shard", "slot").collect()]

    first = order("a", 1)
    assert first == order("b", 1) and first != order("c", 2)
    # In a uniform shuffle, about half of all neighbours rise.
    assert 800 < sum(a < b for a, b in zip(first, first[1:])) < 1200


def test_one_more_shard_only_takes_rows(spark):
    rows = spark.range(20_000).select(shard_of(F.col("id"), 24).alias("a"), shard_of(F.col("id"), 25).alias("b")).collect()
    assert all(r["a"] == r["b"] or r["b"] == 24 for r in rows)
    assert all(700 < n < 970 for n in Counter(r["a"] for r in rows).values())


def test_the_query_lists_every_document(spark, small_dir):
    docs = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = queries.shard_assignments(spark, small_dir).collect()
    assert len(found) == len(docs) and {r["law"] for r in found} == {"key"}
    import zlib

    assert all(r["size"] == len(docs[r["doc_id"]]) + 8 and r["text_crc32"] == zlib.crc32(docs[r["doc_id"]]) for r in found)
    assert all(r["grown_shard"] in (r["shard"], 24) for r in found)
