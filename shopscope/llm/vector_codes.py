"""Vector compression by product codes, learned exactly over metric trees.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in a codebook
of its position. Codebooks are learned by rounds of assigning all parts and moving each entry to the
mean of its parts.

Most of that work is saved by metric trees (an anchors hierarchy). For each part, a block of vectors is
split around anchors, each of which steals the points that are nearer to it than to their own anchor.
The anchors' balls are merged upwards into one root, the two that fit the smallest ball first, and split
downwards in the same way. Every ball caches the sum and number of its points. A round walks down from the
root with the list of entries that may own a point; a ball hands on to its children only those entries
that no other entry beats all over the ball. Once one entry is left, the ball is wholly owned and its
cached sum and count are added without looking at its points.

Trees are built once and stored, a block in a row. Only sums per codebook entry reach the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopscope.llm.shared import pinned

#: Vectors in a block, and points in a ball that isn't split further.
BLOCK, LEAF = 4096, 128


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number rows; in floating point where it can't round."""
    most = (float(np.abs(a).max(initial=0)) + float(np.abs(b).max(initial=0))) ** 2 * a.shape[1]
    kind = float if most < 2**52 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T).astype(np.int64)


@dataclass
class Ball:
    """Points ``start`` to ``end`` of a tree's order, within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    total: np.ndarray
    children: tuple[Ball, Ball] | None = None


def anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """The places of the points that each of up to ``count`` anchors owns, all of them the nearest to it.

    The next anchor is the point farthest from its own anchor. It can only steal a point that is
    farther from its anchor than half the distance between the two anchors.
    """
    chosen = [0]
    owner = np.zeros(len(points), np.int64)
    far = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(chosen) < count and far.max() > 0:
        new = int(far.argmax())
        between = np.sqrt(((points[chosen] - points[new]) ** 2).sum(1))
        open_ = np.flatnonzero(2 * far >= between[owner])
        away = np.sqrt(((points[open_] - points[new]) ** 2).sum(1))
        stolen = open_[away < far[open_]]
        owner[stolen], far[stolen] = len(chosen), away[away < far[open_]]
        chosen.append(new)
    return [own for i in range(len(chosen)) if len(own := np.flatnonzero(owner == i))]


def merge(balls: list[Ball]) -> Ball:
    """One tree over ``balls``, joining the two that fit into the smallest common ball first."""
    while len(balls) > 1:
        centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
        apart = np.sqrt(np.maximum(((centres[:, None] - centres) ** 2).sum(2), 0)) + radii[:, None] + radii
        np.fill_diagonal(apart, np.inf)
        i, j = sorted(np.unravel_index(apart.argmin(), apart.shape))
        a, b = balls[i], balls[j]
        n, m = count(a), count(b)
        centre = (a.total + b.total) / (n + m)
        radius = max(np.linalg.norm(a.centre - centre) + a.radius, np.linalg.norm(b.centre - centre) + b.radius)
        balls = [x for k, x in enumerate(balls) if k not in (i, j)] + [Ball(-1, n + m, centre, radius, a.total + b.total, (a, b))]
    return balls[0]


def count(ball: Ball) -> int:
    """How many points a ball holds; a merged ball keeps the number in ``end``."""
    return ball.end - max(ball.start, 0)


@dataclass
class Tree:
    """The anchors hierarchy of a block's parts: ``order`` lists its points ball by ball."""

    points: np.ndarray
    order: np.ndarray
    root: Ball

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = LEAF) -> Tree:
        order: list[np.ndarray] = []
        placed = 0

        def split(at: np.ndarray) -> Ball:
            nonlocal placed
            own = points[at].astype(float)
            groups = anchors(own, max(2, int(len(at) ** 0.5))) if len(at) > leaf else [at]
            if len(groups) > 1:
                return merge([split(at[g]) for g in groups])
            order.append(at)
            placed += len(at)
            centre = own.mean(0)
            radius = float(np.sqrt(((own - centre) ** 2).sum(1).max()))
            return Ball(placed - len(at), placed, centre, radius, points[at].astype(np.int64).sum(0))

        root = split(np.arange(len(points)))
        return cls(points, np.concatenate(order), root)

    def owners(self, entries: np.ndarray) -> Iterator[tuple[Ball, np.ndarray | int]]:
        """Balls that together hold all points, each with the entry that owns it or an entry for each point.

        A point belongs to its nearest entry, in a tie to the one with the lowest number.
        """
        _, first = np.unique(entries, axis=0, return_index=True)  # of equal entries, the later ones own nothing
        stack = [(self.root, np.sort(first))]
        while stack:
            ball, able = stack.pop()
            if len(able) > 1:
                mine = entries[able].astype(float)
                gaps = ((mine - ball.centre) ** 2).sum(1)
                best = int(gaps.argmin())
                # How much nearer to the best entry than to the others every point of the ball is, at least.
                lead = gaps - gaps[best] - 2 * ball.radius * np.sqrt(((mine - mine[best]) ** 2).sum(1))
                able = able[lead <= 1e-9 * (gaps + gaps[best]) + 1e-3]
            if len(able) == 1:
                yield ball, int(able[0])
            elif ball.children:
                stack += [(child, able) for child in ball.children]
            else:
                yield ball, able[squared_distances(self.points[self.order[ball.start:ball.end]], entries[able]).argmin(1)]

    def tally(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the sum of the points that each entry owns."""
        n, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        for ball, owner in self.owners(entries):
            if isinstance(owner, int):
                n[owner] += count(ball)
                total[owner] += ball.total
            else:
                np.add.at(n, owner, 1)
                np.add.at(total, owner, self.points[self.order[ball.start:ball.end]])
        return n, total

    def codes(self, entries: np.ndarray) -> np.ndarray:
        """The owning entry of each point, in the block's own order."""
        found = np.zeros(len(self.points), np.int64)
        for ball, owner in self.owners(entries):
            leaves = [ball]
            while leaves:
                part = leaves.pop()
                if part.children:
                    leaves += part.children
                else:
                    found[self.order[part.start:part.end]] = owner
        return found


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> Column:
    """floor(scale * x) for each component; null for a vector that is null or holds null or non-finite ones."""
    x = F.transform(vector, lambda c: c.cast("double"))
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(fine, F.transform(x, lambda c: F.floor(c * scale).cast("long")))


def build_blocks(vectors: DataFrame, width: int, parts: int, block: int = BLOCK) -> DataFrame:
    """Blocks of rows with their trees, stored: ``rows`` and ``trees``.

    ``vectors`` has the columns ``kept``, a struct, and ``v``. Vectors shorter than ``width`` are filled with zeros.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, block):
                b = whole.slice(at, block)
                lengths = b["v"].value_lengths().to_numpy()
                v = np.zeros((len(lengths), width), np.int64)
                v[np.arange(width) < lengths[:, None]] = b["v"].flatten().to_numpy()
                v = v.astype(np.result_type(np.min_scalar_type(v.min(initial=0)), np.min_scalar_type(v.max(initial=0)), np.int16))
                trees = [Tree.build(p) for p in np.split(v, parts, 1)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(v)], b["kept"]), pa.array([pickle.dumps(trees)])], ["rows", "trees"])

    kept = vectors.schema["kept"].dataType.simpleString()
    return pinned(vectors.mapInArrow(work, f"rows array<{kept}>, trees binary"))


def learn_codebooks(blocks: DataFrame, codebooks: list[np.ndarray], rounds: int) -> list[np.ndarray]:
    """Codebooks after ``rounds`` of assigning every part and moving each used entry to its parts' floored mean."""
    width = codebooks[0].shape[1]
    for _ in range(rounds):
        def tally(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = codebooks) -> Iterator[pa.RecordBatch]:
            n = np.zeros((len(books), len(books[0])), np.int64)
            total = np.zeros((*n.shape, width), np.int64)
            for b in batches:
                for trees in b["trees"]:
                    for i, tree in enumerate(pickle.loads(trees.as_py())):
                        own, added = tree.tally(books[i])
                        n[i] += own
                        total[i] += added
            part, entry = np.nonzero(n)
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": n[part, entry], "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

        sums = blocks.select("trees").mapInArrow(tally, "part long, entry long, n long, total array<long>").groupBy("part", "entry")
        codebooks = [b.copy() for b in codebooks]
        for r in sums.agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")).collect():
            codebooks[r["part"]][r["entry"]] = np.array(r["total"], np.int64) // r["n"]
    return codebooks


def encode_blocks(blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """The rows of the blocks with ``codes``, an entry number for each part, and ``error``, the squared distance lost."""
    kept = blocks.schema["rows"].dataType.elementType

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                trees = pickle.loads(b["trees"][i].as_py())
                codes = np.stack([t.codes(book) for t, book in zip(trees, codebooks)], 1)
                error = sum(((t.points - book[c]) ** 2).sum(1) for t, book, c in zip(trees, codebooks, codes.T))
                yield pa.RecordBatch.from_arrays([b["rows"].slice(i, 1).flatten(), pa.array(list(codes), pa.list_(pa.int64())), pa.array(error)],
                                                 ["kept", "codes", "error"])

    return blocks.mapInArrow(work, f"kept {kept.simpleString()}, codes array<long>, error long")


def compress_vectors(rows: DataFrame, keep: list[str], vector: str = "embedding", vec_id: str = "vec_id", parts: int = 4,
                     entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors and the codebooks, one array (entry, component) for each part.

    The table has the columns ``kept`` (a struct of the columns ``keep``), ``codes`` and ``error``.
    Components count as floor(scale * x). Vectors that are null or hold null or non-finite components
    are left out. A codebook starts as its part of the vectors with the smallest ids, nulls last; with fewer than
    ``entries`` vectors it has an entry for each. Entries that own no part stay as they are. Vectors shorter than
    the longest, and a length that ``parts`` doesn't divide, are filled up with zeros. Repeated rows
    each get their codes; an empty table gives an empty result and no codebooks.
    """
    vectors = rows.select(F.struct(*keep).alias("kept"), F.col(vec_id).alias("id"), whole_vectors(rows, vector, scale).alias("v")).where("v is not null")
    first = vectors.orderBy(F.asc_nulls_last("id"), "v").limit(entries).select("v").collect()
    if not first:
        return rows.sparkSession.createDataFrame([], f"kept {vectors.schema['kept'].dataType.simpleString()}, codes array<long>, error long"), []
    longest = vectors.agg(F.max(F.size("v"))).first()[0]
    width = max(1, -(-longest // parts)) * parts
    start = np.array([r["v"] + [0] * (width - len(r["v"])) for r in first], np.int64)
    blocks = build_blocks(vectors.select("kept", "v"), width, parts)
    codebooks = learn_codebooks(blocks, np.split(start, parts, 1), rounds)
    return encode_blocks(blocks, codebooks), codebooks
