"""How conversations share their openings: a prefix trie over turns.

Every distinct sequence of first turns is a node. Training on shared openings once instead of once for each
conversation saves tokens; the trie says how many, and where conversations part.

Conversations become paths of turn digests. Equal paths are counted once, and the distinct ones are range-partitioned
by path, so that the conversations below a node lie in neighbouring partitions. Each task builds a
z-fast trie of its range:

- A compacted node stands for a run of turns without a branch. A dictionary finds it by one prefix, its handle:
  of the depths on its run, the one that most powers of two divide.
- Where a conversation leaves the trie is found by a fat binary search over such depths, with as many lookups
  as its number of turns has binary digits.
- Conversations are inserted batch by batch; then the runs are expanded into a node for each turn.

A node whose conversations lie in several partitions is counted by each. Its numbers are sums, so what two
neighbours both count, the path shared by the last conversation of one and the first of the next, is taken off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shopscope.llm.shared import attach_groups, pinned

ROOT = bytes(16)
_NODES = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


def prefix_hashes(path: list[bytes]) -> list[bytes]:
    """A hash for each opening of a path, from none of its turns to all."""
    hashes = [ROOT]
    for digest in path:
        hashes.append(hashlib.md5(hashes[-1] + digest).digest())
    return hashes


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(eq=False)
class Run:
    """A compacted node: the turns after depth ``top`` down to ``end`` on the path that ``hashes`` describes."""

    top: int
    end: int
    hashes: list[bytes]
    sizes: list[int]
    above: Run | None = None
    below: dict[bytes, Run] = field(default_factory=dict)
    n: int = 0
    first: int | None = None

    @property
    def handle(self) -> bytes:
        return self.hashes[two_fattest(self.top, self.end)]


class ZFastTrie:
    """Compacted nodes, found by the hashes of their handles."""

    def __init__(self) -> None:
        self.root = Run(0, 0, [ROOT], [])
        self.handles: dict[bytes, Run] = {}

    def exit_node(self, hashes: list[bytes]) -> Run:
        """The node on whose run a path ends or leaves the trie, or below which it leaves."""
        node, low, high = self.root, 0, len(hashes) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(hashes[middle])
            if found is None:
                high = middle - 1
            elif found.end < len(hashes) and found.hashes[found.end] == hashes[found.end]:
                node, low = found, found.end
            else:
                return found
        return node.below.get(hashes[node.end + 1], node) if node.end + 1 < len(hashes) else node

    def insert(self, hashes: list[bytes], sizes: list[int], n: int, first: int | None) -> None:
        """Add ``n`` conversations with one path; ``first`` is the smallest of their ids."""
        node = self.exit_node(hashes)
        low, high = node.top, min(node.end, len(hashes) - 1)
        while low < high:  # how far the path follows the node's run
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.hashes[middle] == hashes[middle] else (low, middle - 1)
        if low < node.end:
            node = self._split(node, low)
        if low < len(hashes) - 1:
            node = self._hang(Run(low, len(hashes) - 1, hashes, sizes), node)
        node.n, node.first = node.n + n, first if node.first is None else min(node.first, first)

    def _hang(self, node: Run, above: Run) -> Run:
        node.above = above
        above.below[node.hashes[node.top + 1]] = node
        self.handles[node.handle] = node
        return node

    def _split(self, node: Run, depth: int) -> Run:
        """Cut a run at ``depth``; returns the new upper part."""
        del self.handles[node.handle]
        upper = self._hang(Run(node.top, depth, node.hashes, node.sizes), node.above)
        node.top = depth
        self._hang(node, upper)
        return upper

    def nodes(self) -> Iterator[tuple]:
        """Expand the runs into nodes, a row for each depth, with the sums over what lies below them."""
        order = [self.root]
        for run in order:
            order += run.below.values()
        leaves, saved = dict.fromkeys(order, 0), dict.fromkeys(order, 0)
        for run in reversed(order):
            if not run.below:
                leaves[run] = 1
            bytes_, children = saved[run], len(run.below)
            for depth in range(run.end, run.top, -1):
                bytes_ += (run.n - 1) * run.sizes[depth - 1]
                yield run.hashes[depth], run.hashes[depth - 1], depth, run.first, run.n, children, leaves[run], bytes_
                children = 1
            above = run.above
            if above is None:
                yield ROOT, None, 0, run.first, run.n, children, leaves[run], bytes_
            else:
                above.n += run.n
                above.first = run.first if above.first is None else min(above.first, run.first)
                leaves[above] += leaves[run]
                saved[above] += bytes_


def _rows(nodes: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Node rows as Arrow batches."""
    kinds = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in _NODES.split(", ")])
    while part := [r for r, _ in zip(nodes, range(size))]:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), kinds)], schema=kinds)


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        for path, sizes, n, first in zip(*(batch[c].to_pylist() for c in ("path", "sizes", "n", "first"))):
            trie.insert(prefix_hashes(path), sizes, n, first)
    if trie.root.below or trie.root.n:
        yield from _rows(trie.nodes())


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the partitions of two neighbouring conversations both count, with the sign that takes it off."""
    def shared() -> Iterator[tuple]:
        for batch in batches:
            for r in batch.to_pylist():
                path, after = r["path"], r["after"]
                common = next((i for i, (a, b) in enumerate(zip(path, after)) if a != b), min(len(path), len(after)))
                hashes, bytes_ = prefix_hashes(path[:common]), 0
                for depth in range(common, -1, -1):
                    bytes_ += r["sizes"][depth - 1] if depth else 0
                    # A conversation that only goes on in the next partition isn't a leaf.
                    yield (hashes[depth], hashes[depth - 1] if depth else None, depth, None, 0, -(depth < common), -(common == len(path)), bytes_)

    return _rows(shared())


def conversation_paths(turns: DataFrame, every: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, its ``path`` of turn digests, their texts' ``sizes`` in bytes, and its ``node``.

    See :func:`prefix_trie` for odd rows. A conversation's digests, about 50 bytes a turn, meet in one row; its texts don't.
    """
    who, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, said).cast("binary")))
    step = F.struct(F.col(turn).alias("turn"), who.alias("role"), digest.alias("digest"), F.octet_length(said).cast("long").alias("size"))
    steps = turns.select(F.col(conv_id).cast("long").alias("conv_id"), step.alias("step"))
    if every is not None:
        steps = steps.unionByName(every.select(F.col(conv_id).cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    node = F.aggregate("steps.digest", F.lit(ROOT), lambda above, d: F.unhex(F.md5(F.concat(above, d))))
    return paths.select("conv_id", F.col("steps.digest").alias("path"), F.col("steps.size").alias("sizes"), node.alias("node"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie over :func:`conversation_paths`, from the root, which has no turn.

    Columns: ``node`` and ``parent`` (hashes; the root's parent is null), ``depth`` in turns, ``conv_id``, the smallest of the
    conversations that open this way, and ``parent_conv_id``, its parent's; ``n_convs`` conversations, ``n_children``
    ways in which they go on, ``n_leaves`` openings below that none goes on from, and ``saved_bytes``: the text
    that need not be repeated at this node and below.

    Turns without a number come first, and equal numbers are ordered by role and digest. Null roles and texts count as
    empty. Rows without a conversation id are left out. Repeated rows are repeated turns. Ids given
    in ``every`` count as conversations even without turns. Without any conversation the result is empty.
    """
    distinct = paths.groupBy("node").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = pinned(distinct.repartitionByRange(partitions, "path").withColumn("range", F.spark_partition_id()))
    # A row for each partition: its last conversation beside the first one of the next.
    ends = ranges.groupBy("range").agg(F.max(F.struct("path", "sizes")).alias("last"), F.min("path").alias("begin"))
    meeting = ends.select("last.*", F.lead("begin").over(Window.orderBy("range")).alias("after")).where("after is not null")
    counted = ranges.mapInArrow(_local_nodes, _NODES).unionAll(meeting.mapInArrow(_counted_twice, _NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    nodes = pinned(counted.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums))
    inner = nodes.where("n_children > 0").select(F.hex("node").alias("_above"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_n"))
    return attach_groups(nodes.withColumn("_above", F.hex("parent")), inner, "_above", "_n", F.hex("node")).drop("_above", "_n")


def end_digests(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the SHA-256 of the ids, comma-joined in order, of the conversations that end at a node.

    The ids stream through the hash in order, so that many equal conversations need no memory.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

        node = digest = None
        for batch in batches:
            for at, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if at == node:
                    digest.update(b",%d" % conv_id)
                else:
                    if node is not None:
                        yield row()
                    node, digest = at, hashlib.sha256(b"%d" % conv_id)
        if node is not None:
            yield row()

    ordered = paths.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(work, "node binary, ends_sha256 string")
