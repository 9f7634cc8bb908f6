"""Near-duplicate documents by SimHash fingerprints, linked through a table of pivot distances.

Each text gets a 64-bit fingerprint of its word shingles. Two fingerprints link when few bits differ,
and documents that reach each other over links form one component.

Finding the links without comparing all pairs:

- Equal fingerprints are one entry, whatever their number of documents.
- Two entries within ``d`` bits agree on some of their blocks of bits, so entries are gathered in buckets
  by every choice of equal blocks. Blocks grow in number and length with the table, so that a
  bucket holds about one unrelated entry at any size.
- In a bucket, a table of Hamming distances to a fixed number of pivots discards pairs: when any of their
  distances differ by more than ``d``, so do the two entries. The survivors are verified bit by bit.
- A bucket is searched outwards from one entry at a time, and an entry that has been reached is not
  reached again. So a dense group of near copies costs one link for each entry and bucket, not one for each pair.
- The entries of a bucket too large for that meet at midpoints instead: two entries link exactly
  when some value lies within half the distance of both, so all entries around a value hang on one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from shopscope.llm.shared import attach_groups, map_texts, pinned

#: Reference fingerprints, and members of a bucket that are searched together at most.
PIVOTS, CROWD = 32, 1 << 14
_LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """The SimHash of each text as uint64; 0 where a text is null or has no words."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()  # for bytes, both touch ASCII characters only
        if words:
            joined = b" ".join(words)
            ends = list(accumulate(len(w) + 1 for w in words))
            hashes += [xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[shingle - 1:] or ends[-1:])]
            counts[i] = max(1, len(words) - shingle + 1)
    result = np.zeros(len(texts), np.uint64)
    full = counts > 0
    if not full.any():
        return result
    counts = counts[full]
    starts = np.cumsum(counts) - counts
    # Eight one-bit counters fit into a 64-bit number as bytes, each good for 255 additions.
    pieces = -(-counts // 255)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(starts, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    values = np.array(hashes, np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((values >> np.uint64(bit)) & _LANES, cuts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        for byte in range(8):  # little-endian: byte 0 is the lowest
            result[full] |= (2 * ones[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def add_fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 4) -> DataFrame:
    """``keep`` columns of ``docs`` and ``fingerprint`` (the 64 bits as a signed long)."""
    return map_texts(docs, text, keep, "fingerprint long",
                     lambda texts: {"fingerprint": fingerprints(texts, shingle).view(np.int64)})


def _block_keys(fingerprint: Column, entries: int, distance: int) -> Column:
    """A key for each choice of blocks that two near fingerprints may share, about as many values as ``entries``."""
    blocks = next((b for b in range(distance + 1, 65) if entries <= 2 ** (64 * (b - distance) // b)), 64)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) - (1 << 64) * (b == 64) for a, b in zip(edges, edges[1:])]
    chosen = [reduce(int.__or__, c) for c in combinations(masks, blocks - distance)]
    return F.array(*[F.struct(F.lit(i).alias("choice"), fingerprint.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(chosen)])


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int8)


def reach(values: np.ndarray, pivots: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all ``values`` within ``distance`` bits of each other, one fewer than values at most."""
    table = bits_apart(values[:, None], pivots)
    left = np.arange(len(values))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            own = queue.pop()
            near = np.flatnonzero((np.abs(table[left] - table[own]) <= distance).all(1))
            near = near[bits_apart(values[left[near]], values[own]) <= distance]
            if len(near):
                yield np.full(len(near), values[own]), values[left[near]]
                queue += left[near].tolist()
                left = np.delete(left, near)


def _link_buckets(pivots: np.ndarray, distance: int, crowd: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (a, b) within each bucket of sorted rows; a null b marks the members of a bucket of more than ``crowd``."""
    def pack(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (list(zip(*links)) or ([], [])))
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    def crowded(values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": values, "b": pa.nulls(len(values), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, overfull = np.zeros((3, 0), np.int64), False
        for batch in chain(batches, [None]):
            rows = rest if batch is None else np.hstack([rest, [batch[c].to_numpy() for c in ("choice", "bits", "fingerprint")]])
            if not rows.size:
                continue
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)])
            ends = np.r_[starts[1:], rows.shape[1]]
            if batch is not None:  # the last bucket may go on
                rest = rows[:, starts[-1]:]
                starts, ends = starts[:-1], ends[:-1]
            links = []
            for start, end in zip(starts.tolist(), ends.tolist()):
                if end - start > crowd or (start == 0 and overfull):
                    yield crowded(rows[2, start:end])
                elif end - start > 1:
                    links += reach(rows[2, start:end], pivots, distance)
            yield pack(links)
            overfull = batch is not None and (rest.shape[1] > crowd or (overfull and not len(starts)))
            if overfull:
                yield crowded(rest[2, :-1])
                rest = rest[:, -1:]  # one member stays to tell whether the bucket goes on

    return run


def midpoint_links(entries: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect every two fingerprints within ``distance`` bits, however many are close together.

    Each entry is listed under all values within half the distance, 2,081 for 4 bits; those under one value hang on its first.
    """
    half = distance // 2
    flips = [sum(1 << b for b in bits) for n in range(distance - half + 1) for bits in combinations(range(64), n)]
    flips = entries.sparkSession.createDataFrame([(f - (1 << 64) * (f >> 63), f.bit_count() <= half) for f in flips], "flip long, core boolean")
    # The flips are a fixed table that depends on the distance alone.
    around = entries.select(F.col("fingerprint").alias("b")).crossJoin(F.broadcast(flips)).select("b", F.col("b").bitwiseXOR(F.col("flip")).alias("value"), "core")
    first = around.where("core").groupBy("value").agg(F.min("b").alias("a"))
    return around.join(first, "value").where("a != b").select("a", "b").distinct()


def fingerprint_links(entries: DataFrame, distance: int = 4, pivots: int = PIVOTS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect every two fingerprints at most ``distance`` bits apart, over other entries or directly.

    ``entries`` has one row per distinct fingerprint with its number of documents, ``copies``. Links grow
    with the number of entries, not with the pairs of a group.
    """
    points = [r[0] for r in entries.orderBy(F.desc("copies"), "fingerprint").limit(pivots).select("fingerprint").collect()]
    keys = _block_keys(F.col("fingerprint"), entries.count(), distance)
    keyed = entries.select("fingerprint", F.explode(keys).alias("k")).select("k.*", "fingerprint")
    sorted_rows = keyed.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    found = pinned(sorted_rows.mapInArrow(_link_buckets(np.array(points, np.int64), distance, crowd), "a long, b long").distinct())
    links, crowds = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("fingerprint"))
    return links if crowds.isEmpty() else links.unionAll(midpoint_links(crowds, distance))


def smallest_reachable(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each linked node its component's smallest ``rank``: columns ``node`` and ``label``.

    ``links`` has columns a and b, ``nodes`` node and rank. In each round a node takes the smallest
    label of its neighbours and then the label which that label's own node has, so long chains shrink
    by more than half. Rounds run as joins over stored tables until no label changes.
    """
    links = pinned(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    linked = links.select(F.col("a").alias("node")).distinct()
    labels = pinned(nodes.join(linked, "node").select("node", F.struct("rank", "node").alias("label")))
    while True:
        heard = links.join(labels.select(F.col("node").alias("a"), "label"), "a").select(F.col("b").alias("node"), "label", F.lit(None).alias("before"))
        lowest = labels.select("node", "label", F.col("label").alias("before")).unionAll(heard)
        lowest = pinned(lowest.groupBy("node").agg(F.min("label").alias("label"), F.min("before").alias("before")))
        ahead = lowest.select(F.col("node").alias("to"), F.col("label").alias("next"))
        jumped = lowest.join(ahead, F.col("label.node") == F.col("to")).select("node", F.least("label", "next").alias("label"), "before")
        labels = pinned(jumped)
        if labels.where("label != before").isEmpty():
            return labels.select("node", F.col("label.rank").alias("label"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links, the document's own
    included. Null and empty texts share fingerprint zero and link like others. Repeated rows each get
    a row. A null id takes no part in the minimum; a component without any id has a null one. An
    empty table gives an empty result; other columns of ``docs`` are not read.
    """
    marked = pinned(add_fingerprints(docs, [doc_id], text, shingle))
    entries = pinned(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"), F.count("*").alias("copies")))
    nodes = entries.select(F.col("fingerprint").alias("node"), F.coalesce("first_id", F.lit((1 << 63) - 1)).alias("rank"))
    labels = smallest_reachable(fingerprint_links(entries, distance), nodes)
    joined = entries.join(labels, F.col("fingerprint") == F.col("node"), "left")
    groups = pinned(joined.where("copies > 1 or label is not null").select("fingerprint", "copies", F.coalesce("label", "first_id").alias("component_id")))
    found = attach_groups(marked, groups, "fingerprint", "copies", F.coalesce(F.col(doc_id), F.lit(0)).cast("string"))
    component = F.coalesce("component_id", F.col(doc_id))
    return found.select(doc_id, "fingerprint", F.when(component != (1 << 63) - 1, component).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without its near copies: of each component, the row with the component's id stays.

    All columns are kept. Rows must have distinct ids for exactly one of each component to stay;
    documents that repeat the component's id stay together, and documents without an id stay.
    """
    found = near_duplicates(docs, text, doc_id, shingle, distance)
    dropped = found.where(F.col(doc_id) != F.col("component_id")).select(F.col(doc_id).alias("_dropped")).distinct()
    return docs.join(dropped, docs[doc_id] == F.col("_dropped"), "left_anti")
