"""Secret scan that weighs each candidate by who owns it across the corpus.

Patterns find candidates in each text. The hash of each candidate's value is then counted over the
whole corpus by distinct owners and documents. A value that several owners publish, or that stands in many
documents of one, is a copied example, such as a key from a manual; any other looks like a live credential.
Strings that merely look random are reported only when they are owner-specific.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopscope.llm.shared import attach_groups, pinned

#: Name, pattern, group that holds the value, and the value's least length. The last kind is a guess
#: from form alone: a long run that mixes letters and digits.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", ASSIGN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    ("random", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{24,}", 0, 24),
)
NAMED = ("assign", "access", "hex")

_SPAN = "struct<start:int,rank:int,end:int,value:bigint>"


def pattern_spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans (start, rank, end, hash of the value) of a pattern's matches, left to right.

    Positions count code points; the text between matches and the matches alternate, so running
    lengths give them.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        value = F.regexp_extract(part["hit"], pattern, group) if group else part["hit"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.xxhash64(value).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(value) >= least, F.concat(state["spans"], F.array(span.cast(_SPAN)))).otherwise(state["spans"]).alias("spans"))

    empty = F.array().cast(f"array<{_SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", owner: str = "source", shared_by: int = 3, copied_to: int = 20) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, its spans by start and then kind.

    Each span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``owners`` and
    ``documents`` (how many distinct owners and ids have the value) and ``live`` (fewer than
    ``shared_by`` owners and ``copied_to`` documents). Spans of kind ``random`` are listed only if live and apart from all others.
    A null text is empty and has no spans; a null owner counts as one owner. Repeated rows each get a
    row. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*[pattern_spans(body, i, *p[1:]) for i, p in enumerate(PATTERNS)])
    named = [p[0] in NAMED for p in PATTERNS]
    found = pinned(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), spans.alias("spans"))
                   .withColumn("row", F.monotonically_increasing_id()))

    def apart(span: Column) -> Column:
        clash = F.exists("spans", lambda o: F.element_at(F.array(*map(F.lit, named)), o["rank"] + 1) & (o["start"] < span["end"]) & (span["start"] < o["end"]))
        return F.element_at(F.array(*map(F.lit, named)), span["rank"] + 1) | ~clash

    single = found.withColumn("spans", F.filter("spans", apart)).select("row", "doc_id", "owner", F.explode("spans").alias("s")).select("row", "doc_id", "owner", "s.*")
    # Distinct owners and documents are counted in two steps, so that a common value is summed before it is shuffled.
    owners = single.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("spans"))
    documents = single.groupBy("value", "doc_id").agg(F.lit(1)).groupBy("value").agg(F.count("*").alias("documents"))
    groups = pinned(owners.join(documents, "value"))
    judged = attach_groups(single, groups, "value", "spans", F.col("row").cast("string")).withColumn("live", (F.col("owners") < shared_by) & (F.col("documents") < copied_to))
    judged = judged.where(F.element_at(F.array(*map(F.lit, named)), F.col("rank") + 1) | F.col("live"))
    kind = F.element_at(F.array(*[F.lit(p[0]) for p in PATTERNS]), F.col("rank") + 1)
    span = F.struct("start", "rank", kind.alias("kind"), "end", "owners", "documents", "live")
    per_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("secrets"))
    listed = found.select("row", "doc_id").join(per_row, "row", "left")
    none = F.array().cast(per_row.schema["secrets"].dataType)
    return listed.select("doc_id", F.transform(F.coalesce("secrets", none), lambda s: s.dropFields("rank")).alias("secrets"))
