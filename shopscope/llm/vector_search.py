"""Exact top-k search by inner product over a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it. The rows of a pivot, sorted by that
distance, form annuli. For a query ``q`` and a vector ``x`` the inner product is
(|q|² + |x|² - |q - x|²) / 2, and by the triangle inequality |q - x| is at least the gap between the
query's distance to the pivot and the annulus. An annulus whose best possible product lies below the
query's k-th best one so far can't hold a result, so the query doesn't visit it. The first k-th best
comes from a fixed sample of the vectors, which also supplies the pivots.

Components are scaled to whole numbers, so products are exact. Queries and vectors travel in blocks;
each pair of blocks is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shopscope.llm.shared import pinned

#: Vectors in the sample, pivots among them, annuli of each pivot, vectors in a block, and salts that
#: spread the blocks of one annulus.
SAMPLE, PIVOTS, ANNULI, BLOCK, SALTS = 2048, 32, 16, 1024, 8


def whole_vectors(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", scale: int = 1024) -> DataFrame:
    """``vec_id``, ``v``: each vector with floor(scale * x) for its components, and ``row``, a number for each row.

    Null ids, null vectors, and vectors that hold null or non-finite components take no part. Vectors
    shorter than the longest are filled up with zeros, which changes no product.
    """
    x = F.transform(vector, lambda c: c.cast("double"))
    fine = F.col(vec_id).isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = rows.where(fine).select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale)).cast("array<bigint>").alias("v"))
    whole = pinned(whole)
    longest = whole.agg(F.max(F.size("v"))).first()[0] or 0
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size("v")))
    return whole.select("vec_id", filled.alias("v"), F.monotonically_increasing_id().alias("row"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; floating point where it can't round."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2**52 else a @ b.T


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(float), b.astype(float)
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray, annuli: int = ANNULI, block: int = BLOCK) -> tuple[DataFrame, list]:
    """Blocks of vectors by annulus, and a catalogue of the annuli: one entry for each (pivot, annulus).

    The catalogue has at most ``len(pivots) * annuli`` entries, however large the table.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = _matrix(b["v"])
            far = _distances(v, pivots)
            cell = far.argmin(1)
            yield pa.RecordBatch.from_pydict({"vec_id": b["vec_id"], "row": b["row"], "v": b["v"], "cell": pa.array(cell, pa.int32()),
                                              "far": far[np.arange(len(v)), cell], "norm": (v.astype(float)**2).sum(1)})

    placed = vectors.mapInArrow(place, "vec_id long, row long, v array<bigint>, cell int, far double, norm double")
    cuts = placed.groupBy("cell").agg(F.percentile_approx("far", [i / annuli for i in range(1, annuli)], 1000).alias("cuts"))
    edges = {r["cell"]: r["cuts"] for r in cuts.collect()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cell, far = b["cell"].to_numpy(), b["far"].to_numpy()
            ring = np.array([np.searchsorted(edges[c], f) for c, f in zip(cell.tolist(), far)])
            key, v, norm, ids, rows = cell * annuli + ring, _matrix(b["v"]), *(b[c].to_numpy() for c in ("norm", "vec_id", "row"))
            for k in np.unique(key):
                for at in np.split(np.flatnonzero(key == k), range(block, int((key == k).sum()), block)):
                    yield pa.RecordBatch.from_pydict({
                        "annulus": pa.array([k], pa.int32()), "salt": pa.array([int(rows[at[0]]) % SALTS], pa.int32()),
                        "near": [far[at].min()], "far": [far[at].max()], "norm": [norm[at].max()],
                        "ids": [ids[at].astype(np.int64).tobytes()], "rows": [rows[at].astype(np.int64).tobytes()], "vectors": [v[at].astype(np.int64).tobytes()]})

    # Ranges of (pivot, distance) keep an annulus together; the row number spreads many equal vectors.
    sorted_rows = placed.repartitionByRange("cell", "far", "row").sortWithinPartitions("cell", "far")
    blocks = pinned(sorted_rows.mapInArrow(pack, "annulus int, salt int, near double, far double, norm double, ids binary, rows binary, vectors binary"))
    catalogue = blocks.groupBy("annulus").agg(F.min("near").alias("near"), F.max("far").alias("far"), F.max("norm").alias("norm")).collect()
    return blocks, sorted(tuple(r) for r in catalogue)


def top_k(rows: DataFrame, k: int = 10, every: int = 100, vector: str = "embedding", vec_id: str = "vec_id", scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    Queries are the rows whose id is divisible by ``every``, each compared with every row but itself. Ties go to the
    smaller id. Rows that repeat an id are queries and results of their own. With fewer than ``k`` other
    rows all are listed. An empty table gives an empty result.
    """
    vectors = whole_vectors(rows, vector, vec_id, scale)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    schema = "query_row long, query_id long, vec_id long, score long"
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    some, some_rows = np.array(sample["v"].tolist(), np.int64), sample["row"].to_numpy()
    pivots = np.unique(some, axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:PIVOTS]]
    blocks, catalogue = build_index(vectors, pivots)
    ring, near, far, norm = (np.array(c) for c in zip(*catalogue))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries in blocks for each annulus that may hold one of their results."""
        for b in batches:
            q, ids, rows = _matrix(b["v"]), b["vec_id"].to_numpy(), b["row"].to_numpy()
            known = np.where(some_rows == rows[:, None], np.iinfo(np.int64).min, _products(q, some))
            floor = np.sort(known, 1)[:, -k] if known.shape[1] >= k else np.full(len(q), np.iinfo(np.int64).min)
            away = _distances(q, pivots)[:, ring // ANNULI]
            gap = np.maximum(np.maximum(near - away, away - far) - 1e-3, 0)
            bound = ((q.astype(float)**2).sum(1)[:, None] + norm - gap**2) / 2 + 1
            for i, annulus in enumerate(ring):
                at = np.flatnonzero(bound[:, i] >= floor)
                if len(at):
                    yield pa.RecordBatch.from_pydict({"annulus": pa.array([annulus], pa.int32()), "query_ids": [ids[at].astype(np.int64).tobytes()], "query_rows": [rows[at].astype(np.int64).tobytes()],
                                                      "queries": [q[at].astype(np.int64).tobytes()], "floors": [floor[at].tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                ids, rows, query_ids, query_rows, floors = (np.frombuffer(r[c], np.int64) for c in ("ids", "rows", "query_ids", "query_rows", "floors"))
                score = _products(np.frombuffer(r["queries"], np.int64).reshape(len(query_ids), -1), np.frombuffer(r["vectors"], np.int64).reshape(len(ids), -1))
                wanted = (score >= floors[:, None]) & (rows != query_rows[:, None])
                q, x = np.nonzero(wanted)
                order = np.lexsort((ids[x], -score[q, x], q))
                q, x = q[order], x[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                q, x = q[place < k], x[place < k]
                yield pa.RecordBatch.from_pydict({"query_row": query_rows[q], "query_id": query_ids[q], "vec_id": ids[x], "score": score[q, x]})

    queries = vectors.where(F.col("vec_id") % every == 0).mapInArrow(plan, "annulus int, query_ids binary, query_rows binary, queries binary, floors binary")
    salted = pinned(queries).withColumn("salt", F.explode(F.array(*[F.lit(i) for i in range(SALTS)])))
    found = salted.join(blocks, ["annulus", "salt"]).select("query_ids", "query_rows", "queries", "floors", "ids", "rows", "vectors").mapInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
