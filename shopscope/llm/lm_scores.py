"""Language-model scores of documents by stupid backoff over the corpus's own word pairs.

A word is likely where other documents have it after the same word before; failing that, the score backs
off to how common the word is, at a discount. A document's own pairs don't count as evidence for it, so
text that resembles nothing else in the corpus scores low.

Words and pairs are keyed by 64-bit hashes, so no list of words limits or accompanies them. Their counts
are partitioned by key. A block of documents sends each distinct word and pair it holds, with its count, to
the key's partition; there the counts of all blocks are summed and joined back to the keys. The block then
scores its documents with them. Rows are packed: one holds all keys that a block has in a partition. A pair
that every document has takes one entry for each block, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

BACKOFF = 0.4
#: Least number of partitions of the count tables, words of the corpus that one of them may stand for (larger
#: corpora get more partitions, so that each fits in a task's memory), and words in a block of documents.
PARTITIONS, PART_WORDS, BLOCK_WORDS = 1024, 5_000_000, 1_000_000

_BLOCK = "ids array<long>, sizes binary, words binary, hashes binary"


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def hashes(self) -> np.ndarray:
        """The words' 64-bit hashes, the same in every process."""
        return np.frombuffer(b"".join(blake2b(w.encode(), digest_size=8).digest() for w in self), np.uint64)


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def count_words(docs: DataFrame, text: str = "text") -> int:
    """The number of words in the whole table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"n": [sum(len(_words(t)) for batch in batches for t in batch.column(0).to_pylist())]})

    return docs.select(text).mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0


def _blocks(docs: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, list[np.ndarray], np.ndarray]]:
    """Ids and word numbers of some documents at a time, with about ``size`` words together, and the words' hashes."""
    ids, texts, held, numbers = [], [], 0, Numbers()
    for batch in docs:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append(doc_id)
            texts.append(np.fromiter(map(numbers.__getitem__, _words(text)), np.int64))
            held += len(texts[-1])
            if held >= size or len(ids) >= size // 10:
                yield ids, texts, numbers.hashes()
                ids, texts, held, numbers = [], [], 0, Numbers()
    if ids:
        yield ids, texts, numbers.hashes()


def _document_pairs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document and the number of each word pair in a block; no pair crosses from one document to the next."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    inside = doc[1:] == doc[:-1]
    return doc[1:][inside], (words[:-1] << 32 | words[1:])[inside]


def _keys(hashes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The keys of a block's words and then of its distinct pairs."""
    return np.concatenate([hashes, hashes[pairs >> 32] * 0x9E3779B97F4A7C17 + hashes[pairs & 0xFFFFFFFF]])


def _by_part(keys: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, and with that their partitions, and the partitions in that order."""
    order = np.argsort(keys)
    return order, ((keys[order] >> 32) * partitions >> 32).astype(np.int64)


def _packed(array: np.ndarray) -> bytes:
    """Size and compressed bytes of an array, all first bytes first: high bytes are mostly alike."""
    planes = array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _binary(arrays: list[np.ndarray | None]) -> pa.Array:
    return pa.array([None if a is None else _packed(a) for a in arrays], pa.binary())


def score_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", backoff: float = BACKOFF,
                    partitions: int = PARTITIONS, part_words: int = PART_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``log_prob``, the mean natural log score of its words.

    A word w after v scores c(v w) / c(v) if other documents hold the pair c(v w) > 0 times, and else
    ``backoff`` * c(w) / N; a first word scores c(w) / N. c(v), c(w) and N count the whole table, however
    rare the words. Null and empty texts have no words and a null score. Repeated rows each get a row and
    count as other documents. An empty table gives an empty result.
    """
    total = count_words(docs, text)
    log_total = np.log(max(total, 1))
    partitions = max(partitions, total // part_words)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with a block's distinct words and pairs in each partition, and one row with the block's documents."""
        for n, (ids, texts, hashes) in enumerate(_blocks(batches, block_words)):
            block = (TaskContext.get().partitionId() << 32) + n
            sizes, words = np.array([len(t) for t in texts]), np.concatenate(texts)
            pairs, times = np.unique(_document_pairs(words, sizes)[1], return_counts=True)
            keys, times = _keys(hashes, pairs), np.concatenate([np.bincount(words, minlength=len(hashes)), times])
            order, part = _by_part(keys, partitions)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            rows = len(starts)
            yield pa.RecordBatch.from_pydict({
                # The block's own row is alone in its group.
                "part": pa.array([-1 - block, *part[starts].tolist()], pa.int64()), "block": pa.array([block] * (rows + 1), pa.int64()),
                "keys": _binary([None, *np.split(keys[order], starts[1:])][:rows + 1]),
                "times": _binary([None, *np.split(times[order].astype(np.int32), starts[1:])][:rows + 1]),
                "ids": pa.array([ids, *[None] * rows], pa.list_(pa.int64())),
                "sizes": _binary([sizes.astype(np.int64), *[None] * rows]), "words": _binary([words.astype(np.uint32), *[None] * rows]),
                "hashes": _binary([hashes, *[None] * rows])})

    def look_up(rows: pa.Table) -> pa.Table:
        """Count the keys of a partition over all blocks, and give each block the counts of its own keys."""
        kept = rows.select(["part", "block", "ids", "sizes", "words", "hashes"])
        if rows["part"][0].as_py() < 0:
            return kept.append_column("counts", pa.nulls(len(rows), pa.binary()))
        keys, times = ([_unpacked(x, t) for x in rows[c].to_pylist()] for c, t in (("keys", np.uint64), ("times", np.int32)))
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        summed = np.bincount(at, np.concatenate(times))[at].astype(np.int64)
        return kept.append_column("counts", _binary(np.split(summed, np.cumsum([len(k) for k in keys])[:-1])))

    def add_up(rows: pa.Table) -> pa.Table:
        """The scores of a block's documents."""
        rows = rows.sort_by("part")
        ids, sizes, words, hashes = (rows[c][0].as_py() for c in ("ids", "sizes", "words", "hashes"))
        sizes, words, hashes = _unpacked(sizes, np.int64), _unpacked(words, np.uint32).astype(np.int64), _unpacked(hashes, np.uint64)
        doc, pair = _document_pairs(words, sizes)
        distinct, at = np.unique(pair, return_inverse=True)
        everywhere = np.zeros(len(hashes) + len(distinct), np.int64)
        counts = [_unpacked(c, np.int64) for c in rows["counts"].to_pylist()[1:]]
        everywhere[_by_part(_keys(hashes, distinct), partitions)[0]] = np.concatenate([*counts, everywhere[:0]])
        log_often, together = np.log(everywhere[:len(hashes)]), everywhere[len(hashes):]
        both, own = np.unique(doc << 32 | at, return_counts=True)
        doc, at = both >> 32, both & 0xFFFFFFFF
        others, pair = together[at] - own, distinct[at]
        after = np.log(np.maximum(others, 1)) - log_often[pair >> 32]
        value = own * np.where(others > 0, after, np.log(backoff) + log_often[pair & 0xFFFFFFFF] - log_total)
        score, has = np.bincount(doc, value, len(sizes)), sizes > 0
        score[has] += log_often[words[(np.cumsum(sizes) - sizes)[has]]] - log_total
        mean = pa.array(score / np.maximum(sizes, 1), pa.float64(), mask=~has)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": sizes, "log_prob": mean})

    packed = docs.select(F.col(doc_id).cast("long"), text).mapInArrow(pack, f"part long, block long, keys binary, times binary, {_BLOCK}")
    counted = packed.groupBy("part").applyInArrow(look_up, f"part long, block long, {_BLOCK}, counts binary")
    return counted.groupBy("block").applyInArrow(add_up, "doc_id long, n_words long, log_prob double")
