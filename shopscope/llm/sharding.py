"""Shuffled training shards by a two-pass external shuffle.

A record's key decides its shard by rendezvous hashing: every shard draws a hash for the key and the
highest one wins. One more shard only takes the keys on which its own hash is the highest; no record
moves between the old shards.

The order within a shard is a uniform shuffle. The first pass scatters a shard's records into buckets
that fit in memory, by a seeded hash of each record's place in the input, so that neither equal records
nor a key with a third of all rows can overfill a bucket. The second pass shuffles each bucket with
Spark's ``shuffle`` function, a Fisher-Yates shuffle, and writes it as one file of its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Text that one task shuffles in memory, in bytes. Give very large tables larger buckets (100 TB and
#: 1 GB make 100,000 tasks) on executors with several times that memory for each core.
BUCKET = 64 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, that a key belongs to. All null keys share one."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(s, key), s.alias("shard")))
    return F.array_max(draws)["shard"]


def record_bytes(text: Column) -> Column:
    """A record's size: its text's UTF-8 bytes (none if null) and eight for its key."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(docs: DataFrame, folder: str, shards: int = 24, key: str = "doc_id", text: str = "text",
                 bucket: int = BUCKET, seed: int = 0) -> None:
    """Write ``docs`` to the new folder ``folder`` as shuffled shards, one subfolder for each.

    Every row is written, whether it repeats, lacks its key or its text, or is very long. Rows are stored
    whole in the column ``record``, so no name of theirs can clash. Pass a stored table: a repeated
    task must read its rows in the same order. The same files and seed then give the same shards
    and, with the same session settings, the same order.
    """
    shard = shard_of(F.col(key), shards)
    loads = {r["shard"]: r["bytes"] for r in docs.groupBy(shard.alias("shard")).agg(F.sum(record_bytes(F.col(text))).alias("bytes")).collect()}
    parts = [-(-loads.get(s, 1) // bucket) for s in range(shards)]
    before = [sum(parts[:s]) for s in range(shards)]

    records = docs.select(F.struct("*").alias("record"), shard.alias("shard"), F.monotonically_increasing_id().alias("place"))
    own = F.pmod(F.xxhash64(F.lit(seed), "place"), F.get(F.array(*map(F.lit, parts)), F.col("shard"))).cast("int")
    scattered = records.withColumn("bucket", F.get(F.array(*map(F.lit, before)), F.col("shard")) + own)
    # One bucket for each partition, so that a task holds no more than one in memory.
    scattered = scattered.repartitionById(sum(parts), F.col("bucket"))
    held = scattered.groupBy("bucket").agg(F.first("shard").alias("shard"), F.collect_list(F.struct("place", "record")).alias("rows"))
    in_order = F.array_sort("rows", lambda a, b: F.signum(a["place"] - b["place"]).cast("int"))
    shuffled = held.select("shard", "bucket", F.posexplode(F.shuffle(in_order, seed)).alias("at", "row"))
    shuffled.select("shard", "bucket", "at", "row.record").write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, record: StructType) -> DataFrame:
    """The rows that :func:`write_shards` wrote: ``record``, ``shard`` and ``slot``.

    ``record`` is the schema of the table that was written. Slots count the rows of a shard from 0
    without gaps, in shuffled order. An empty table gives an empty result.
    """
    fields = [StructField(c, IntegerType()) for c in ("bucket", "at", "shard")]
    stored = spark.read.schema(StructType([*fields[:2], StructField("record", record), fields[2]])).parquet(folder)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("shard", "bucket").count().select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    # One row for each bucket of text: 100,000 rows for 100 TB in buckets of 1 GB.
    return stored.join(F.broadcast(starts), "bucket").select("record", "shard", (F.col("start") + F.col("at")).alias("slot"))
