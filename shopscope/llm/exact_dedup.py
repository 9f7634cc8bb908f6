"""Exact deduplication of texts that splits off heavy hitters.

Texts are compared by the SHA-256 of their white-space-normalised form. A frequent-items sketch (a
Misra-Gries summary, ``approx_top_k``) proposes the digests that fill a noticeable share of the
table. Their exact winners are computed with a map-side aggregate and broadcast, so that copies of a
very common text are recognised where they lie, without a shuffle. The remaining digests, of which
none is common, meet in an ordinary shuffle. The sketch only decides which way a row takes; the result
is exact either way.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopscope.llm.shared import pinned

#: Digests that the sketch reports, and that it counts at once: with 8,192 counters, a digest that
#: holds more than about 1/2,000 of all rows is reported for certain.
HEAVY, COUNTERS = 2048, 8192


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with each run of ASCII white space as one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def heavy_groups(hashed: DataFrame, digest: str, doc_id: str, heavy: int = HEAVY, counters: int = COUNTERS) -> DataFrame:
    """Frequent digests with their exact smallest id and row count; at most ``heavy`` rows."""
    top = hashed.agg(F.expr(f"approx_top_k({digest}, {heavy}, {counters})").alias("t")).select(F.explode("t").alias("t"))
    frequent = top.where("t.count > 1").select(F.col("t.item").alias(digest))
    exact = hashed.join(F.broadcast(frequent), digest, "left_semi").groupBy(digest)
    return pinned(exact.agg(F.min(doc_id).alias("heavy_id"), F.count("*").alias("heavy_size")))


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id is kept; a null id comes last. When the smallest id
    occurs on several equal rows, exactly one of them is kept. An empty table gives an empty result.
    """
    hashed = pinned(docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("text_sha256")))
    marked = hashed.join(F.broadcast(heavy_groups(hashed, "text_sha256", "doc_id")), "text_sha256", "left")
    settled = F.col("heavy_size").isNotNull() & F.col("heavy_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("heavy_id"))
    copies = marked.where(settled).select("doc_id", F.col("heavy_id").alias("keep_id"), F.col("heavy_size").alias("group_size"), F.lit(False).alias("kept"), "text_sha256")
    same = Window.partitionBy("text_sha256")
    place = F.row_number().over(same.orderBy(F.col("doc_id").asc_nulls_last()))
    rest = marked.where(~settled).select(
        "doc_id", F.min("doc_id").over(same).alias("keep_id"),
        F.coalesce("heavy_size", F.count("*").over(same)).alias("group_size"), (place == 1).alias("kept"), "text_sha256")
    return copies.unionAll(rest)


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all their columns.

    Copies of common texts are removed before anything is shuffled.
    """
    digest = text_digest(F.col(text))
    hashed = pinned(docs.select(F.col(doc_id).alias("_id"), digest.alias("_digest")))
    heavy = heavy_groups(hashed, "_digest", "_id")
    rows = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), digest.alias("_digest"))
    left = rows.join(F.broadcast(heavy), "_digest", "left").where(F.col("heavy_id").isNull() | F.col("_id").eqNullSafe(F.col("heavy_id")))
    place = F.row_number().over(Window.partitionBy("_digest").orderBy(F.col("_id").asc_nulls_last()))
    return left.withColumn("_place", place).where("_place = 1").select("_row.*")
