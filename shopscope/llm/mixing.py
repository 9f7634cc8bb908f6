"""Mixing sources to target weights with an exact splitting tree.

Each source's documents fall into cells by hash. The source's target decides how often the whole source
enters the mix and which further cells enter once more, so that its words come as close to the target
as whole cells allow. The drawn cells are permuted and cut into blocks of about equal size. A splitting
tree deals the blocks of all sources to the output shards: at each node a multivariate hypergeometric
draw splits the exact number of blocks per source between the two halves of the shards, as a uniform
shuffle of all blocks would. No block goes to two shards, and each shard orders its documents at random.

Shards follow the size of the mix and cells the number of documents, so neither grows without end. A
source has at most ``MOST_CELLS`` cells, whose word counts meet in one task. Any number of sources will
do: beyond ``POOLS`` of them, several share a place in the tree. Only one count for each such place
reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shopscope.functions.quantiles import ordinal_rank
from shopscope.llm.shared import pinned

WEIGHTS = (3, 1, 2)
#: Words and documents that a shard of a large mix holds: about 200 MB of text.
SHARD_LOAD = 1 << 25
LEAST_SHARDS = 64
BLOCKS_PER_SHARD = 64
CELL_DOCS, LEAST_CELLS, MOST_CELLS = 64, 1 << 10, 1 << 20
POOLS = 1024
#: A plan of at most this many cells (under 100 bytes each) is broadcast; a larger one is joined by a shuffle.
BROADCAST_CELLS = 200_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (columns ``source`` and ``words``, a row each) with its ``place`` from 0 and its ``target``.

    Sources take the ``weights`` in turn, ordered by code point, a null source last. ``share`` of all
    words is divided by weight, at most ``most`` times a source's own. What a full source can't take
    goes to the others by weight: the words per unit of weight rise until no further source is full.
    """
    ranked = ordinal_rank(sources.withColumn("_null", F.col("source").isNull()), [], ["_null", "source"], name="place").drop("_null")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = pinned(ranked.withColumn("place", F.col("place") - 1).withColumn("_weight", turn[(F.col("place") % len(weights)).cast("int")]))
    level, before = 0.0, -1.0
    while level > before:
        before = level
        full = F.col("_weight") * level > most * F.col("words")
        sums = ranked.agg(F.sum("words").alias("all"), F.sum(F.when(full, F.col("words"))).alias("full"),
                          F.sum(F.when(~full, F.col("_weight"))).alias("open")).first()
        if sums["open"]:
            level = (share * sums["all"] - most * (sums["full"] or 0)) / sums["open"]
    return ranked.withColumn("target", F.least(most * F.col("words"), F.col("_weight") * level)).drop("_weight")


def draw_cells(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often each cell enters the mix, so that the words drawn come near ``target``.

    Every cell enters the same whole number of times; the rest of the target is filled with further
    cells in random order, each taken if it fits, and one last cell if that ends nearer the target.
    """
    total = int(words.sum())
    times = np.full(len(words), int(target // total) if total else 1)
    left = target - times[0] * total
    for i in rng.permutation(len(words)):
        if 0 < words[i] <= left:
            times[i] += 1
            left -= words[i]
    spare = np.flatnonzero((times == times.min()) & (words > 0) & (words < 2 * left))
    if len(spare):
        times[spare[np.abs(words[spare] - left).argmin()]] += 1
    return times


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Blocks of each source that each shard gets, shard by shard; together they are ``quotas``."""
    if shards == 1:
        yield quotas
        return
    half = shards // 2
    first = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    yield from split_quotas(first, half, rng)
    yield from split_quotas(quotas - first, shards - half, rng)


def plan_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the columns ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_shards``.

    ``mix_size`` counts the words between ASCII white space (null text: 0), ``mix_shards`` lists the
    output shard of each copy that the mix takes; it is empty for a document that stays out. For targets
    see :func:`source_targets`. A document's cell depends on its id and text alone and draws are seeded,
    so that a rerun gives the same mix. Rows that repeat in id and text are taken equally often. An empty
    table gives an empty result. For the options see :func:`_plan`.
    """
    return _plan(docs, **options)[0].select("document.*", "mix_size", "mix_source_size", "mix_target", "mix_shards")


def _plan(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
          weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
          shards: int | None = None, seed: int = 0, broadcast_cells: int = BROADCAST_CELLS) -> tuple[DataFrame, int]:
    """The plan, with each row of ``docs`` whole in the column ``document`` so that no names clash, and the number of shards.

    Without ``shards`` their number follows the size of the mix. ``docs`` is read three times: for its
    row count, its words per cell and the plan.
    """
    n_cells = min(max(LEAST_CELLS, 1 << (docs.count() // CELL_DOCS).bit_length()), MOST_CELLS)
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    cell = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.length(text), F.substring(text, 1, 64)), F.lit(n_cells)).cast("int")
    cells = pinned(docs.select(F.col(source).alias("source"), cell.alias("cell"), size.alias("words"))
                   .groupBy("source", "cell").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("docs")))
    sources = cells.groupBy("source").agg(F.sum("words").alias("words"), F.sum("docs").alias("docs"))
    # An empty source enters once as a whole, and every document weighs one beside its words.
    load = F.when(F.col("words") > 0, F.col("target") * (1 + F.col("docs") / F.col("words"))).otherwise(F.col("docs"))
    sources = pinned(source_targets(sources, weights, share, most).withColumn("pool", F.col("place") % POOLS).withColumn("load", load))
    loads = {r["pool"]: r["load"] for r in sources.groupBy("pool").agg(F.sum("load").alias("load")).collect()}
    total = sum(loads[p] for p in sorted(loads))
    n_shards = shards or max(LEAST_SHARDS, int(total // SHARD_LOAD))
    quotas = np.array([max(1, round(loads[p] / total * n_shards * BLOCKS_PER_SHARD)) for p in sorted(loads)], np.int64)

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "cell"], ignore_index=True)
        pool = int(rows["pool"][0])
        rng = np.random.default_rng([seed, pool])
        times = [draw_cells(part["words"].to_numpy(), part["target"].iloc[0], rng) for _, part in rows.groupby("place")]
        drawn = rng.permutation(np.repeat(np.arange(len(rows)), np.concatenate(times)))
        weight = (rows["words"] + rows["docs"]).to_numpy()[drawn]
        block = ((weight.cumsum() - weight / 2) / weight.sum() * quotas[pool]).astype(np.int64)
        own = [q[pool] for q in split_quotas(quotas, n_shards, np.random.default_rng(seed))]
        given: list[list[int]] = [[] for _ in range(len(rows))]
        for i, shard in zip(drawn.tolist(), np.repeat(np.arange(n_shards), own)[block].tolist()):
            given[i].append(shard)
        return pd.DataFrame({"_place": rows["place"], "_cell": rows["cell"], "mix_shards": given})

    keyed = cells.withColumnRenamed("source", "_source")
    wanted = keyed.join(sources.select("source", "place", "pool", "target"), F.col("_source").eqNullSafe(F.col("source")))
    dealt = wanted.select("pool", "place", "cell", "words", "docs", "target").groupBy("pool").applyInPandas(
        deal, "_place long, _cell int, mix_shards array<int>")
    plan = pinned(dealt.join(sources, F.col("_place") == F.col("place")).select(
        F.col("source").alias("_source"), "_cell", F.col("words").alias("mix_source_size"), F.col("target").alias("mix_target"), "mix_shards"))
    if plan.count() <= broadcast_cells:
        plan = F.broadcast(plan)
    marked = docs.select(F.struct("*").alias("document"), F.col(source).alias("_of"), size.alias("mix_size"), cell.alias("_at"))
    joined = marked.join(plan, F.col("_of").eqNullSafe(F.col("_source")) & (F.col("_at") == F.col("_cell")))
    return joined.drop("_source", "_cell", "_of", "_at"), n_shards


def draw_mix(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", **options) -> DataFrame:
    """The mixed documents: the columns of ``docs``, a row for each copy taken; a partition is a shard in random order."""
    planned, shards = _plan(docs, seed=seed, doc_id=doc_id, **options)
    copies = planned.select("document", F.posexplode("mix_shards").alias("_copy", "_shard"))
    copies = copies.withColumn("_order", F.xxhash64(F.lit(seed), F.col("document")[doc_id], "_copy"))
    return copies.repartitionById(shards, F.col("_shard")).sortWithinPartitions("_order").select("document.*")
