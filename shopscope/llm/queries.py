"""Named corpus queries over a data folder: each applies one operator to a whole table.

The operators return texts, spans or rows; these functions condense them into counts, digests and ids
that are easy to compare between runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopscope.llm import exact_dedup, lm_scores, mixing, personal_data, pieces, secrets, sharding, simhash, toxicity, vector_codes, vector_search, warc
from shopscope.llm.shared import attach_groups, pinned
from shopscope.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_list(spans: Column, chosen: Callable[[Column], Column] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined with commas in their order."""
    spans = F.filter(spans, chosen) if chosen else spans
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, chosen: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(spans, chosen)).cast("long")


def _kind_counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """``n_<kind>``: the number of spans of each kind."""
    def count(kind: str) -> Column:
        return _count(spans, lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return [count(k) for k in kinds]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of plain matches, and all spans with disguised ones."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))

    def plain(s: Column) -> Column:
        return ~s["disguised"]

    counts = _kind_counts(F.filter("spans", plain), personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("spans"), plain).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"), _count(F.col("spans"), lambda s: s["disguised"]).alias("n_disguised"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and a digest of the named kinds, all spans, and how many look live."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))

    def named(s: Column) -> Column:
        return s["kind"].isin(*secrets.NAMED)

    counts = _kind_counts(F.col("secrets"), secrets.NAMED)
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("secrets"), named).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.col("secrets")).alias("spans"), _span_list(F.col("secrets"), lambda s: s["live"]).alias("live_spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fifth of the ids that training never sees marked."""
    docs = table(spark, data_dir, "documents")
    machine = toxicity.train(docs, table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, machine, keep=["doc_id"])
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix takes of every document, beside its source's size and target."""
    planned = mixing.plan_mix(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                          F.col("mix_target").alias("target"), (F.col("mix_size") * F.size("mix_shards")).alias("taken"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether the document is kept."""
    return exact_dedup.mark_copies(table(spark, data_dir, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return vector_search.top_k(table(spark, data_dir, "embeddings"), k=10, every=100)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    vocabulary = pieces.Vocabulary.load()
    encoded = pieces.encode_texts(table(spark, data_dir, "documents"), vocabulary, keep=["doc_id", "text"])
    decoded = pieces.decode_texts(encoded, vocabulary)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "\u2581", " ")).alias("round_trip"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as archived: its payload's size and digest, and the response that a repeated payload refers to.

    The archives stay in a new folder under the cluster's shared checkpoint folder. Sizes and digests
    of responses are computed from the payloads that were read back.
    """
    folder = warc.archive_folder(spark)
    warc.write_archive(warc.records(table(spark, data_dir, "pages")), folder)
    found = warc.read_archive(spark, folder)
    return found.select(warc.page_of("record_id").alias("page_id"), F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                        F.coalesce(warc.base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"), "record_type", warc.page_of("refers_to").alias("refers_to"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's words are, given the word pairs of all other documents."""
    return lm_scores.score_documents(table(spark, data_dir, "documents"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies after shuffling all into 24 shards, and where with one shard more.

    The shards stay in a new folder under the cluster's shared checkpoint folder; sizes and checksums
    are computed from the texts read back.
    """
    docs = table(spark, data_dir, "documents")
    folder = scratch_path(spark, f"shards-{uuid.uuid4().hex}")
    sharding.write_shards(docs, folder, shards=24)
    text, doc_id = F.col("record.text"), F.col("record.doc_id")
    return sharding.read_shards(spark, folder, docs.schema).select(
        doc_id.alias("doc_id"), sharding.record_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), sharding.shard_of(doc_id, 25).alias("grown_shard"))


def vector_code_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's four-byte code, what the code loses, the loss of its label's vectors together, and a digest of the codebooks."""
    found, codebooks = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"), ["vec_id", "label"])
    numbers = ",".join(str(n) for book in codebooks for n in book.ravel())
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    # A null label gets a key of its own, so that null labels are summed together.
    label = F.coalesce(F.concat(F.lit("="), F.col("kept.label").cast("string")), F.lit("none"))
    coded = pinned(found.select(F.col("kept.vec_id").alias("vec_id"), code.alias("code"), "error", label.alias("_label")))
    by_label = pinned(coded.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count("*").alias("_n")))
    joined = attach_groups(coded, by_label, "_label", "_n", F.coalesce(F.col("vec_id"), F.lit(0)).cast("string"))
    return joined.select("vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256"))
