"""SentencePiece encoding and decoding of whole tables by suffix-array matching.

The model is a byte-pair vocabulary with byte fallback. Its merges never cross from a word into the
space after it, nor (in most vocabularies) from letters to punctuation, so a text is encoded chunk by
chunk (spaces and what stands behind them), and a batch encodes each chunk that is new to it once:

1. The new chunks are concatenated (in blocks of bounded length) and their suffixes sorted, by as many characters as the
   longest piece has.
2. Binary search finds the range of suffixes that start with each piece: all its occurrences.
3. The occurrences are edges between text positions. Sorted by position, they form a table of the
   piece that spans any (start, length).
4. Relaxation merges neighbouring symbols along these edges, in each chunk the best-ranked edge first,
   until no edge joins two symbols. This is the order in which the vocabulary's merges apply.

The results equal those of the reference library for the same model.
"""

from __future__ import annotations

import heapq
import os
import re
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopscope.llm.shared import map_texts

MODEL = "piece_bpe_32k.model"
NO_EDGE = np.iinfo(np.int32).max
#: Chunks of more symbols are merged with a heap, which stays fast for runs without any space.
LONG = 200
#: Chunks whose ids a worker remembers between batches.
KNOWN = 250_000
#: Letters of new chunks that are indexed together. Their suffixes and edges take some 300 bytes a letter.
AT_ONCE = 100_000
_SPACE = "▁"
_WORD = re.compile(" +[^ ]*| *[^ ]+")
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_RUN = re.compile(f" *(?:[{_LATIN}]+|[^ {_LATIN}]+)| +")


@dataclass
class Vocabulary:
    """Pieces by id, with the rank in which merges apply (lower first) and the ids of the 256 bytes."""

    pieces: list[str]
    ranks: np.ndarray
    bytes: np.ndarray
    plain: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a SentencePiece model; by default the 32,000 pieces in the folder ``TOKENIZER_DIR``."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        size = range(model.get_piece_size())
        scores = np.array([model.get_score(i) for i in size])
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        plain = np.array([not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i)) for i in size])
        first = next(i for i in size if model.is_byte(i))
        return cls([model.id_to_piece(i) for i in size], ranks, np.arange(first, first + 256), plain)


class Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts with a :class:`Vocabulary`."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        ids = np.array(sorted(np.flatnonzero(vocabulary.plain), key=lambda i: len(vocabulary.pieces[i])))
        texts = [vocabulary.pieces[i] for i in ids]
        self.longest = max(map(len, texts))
        # Runs of letters and of other signs can be chunks of their own only if no piece joins the two.
        self.chunk = _RUN if all(_RUN.fullmatch(t.replace(_SPACE, " ")) for t in texts) else _WORD
        self.letters = np.unique(np.array([ord(c) for t in texts for c in t], np.uint32))
        self.ids, self.lengths = ids, np.array([len(t) for t in texts])
        # Letters as two-byte numbers from 1; 0 ends a suffix and 65535 lies beyond all letters.
        table = np.zeros((len(texts), self.longest), ">u2")
        for row, t in zip(table, texts):
            row[:len(t)] = self._numbers(np.array([ord(c) for c in t], np.uint32))
        above = np.where(np.arange(self.longest) < self.lengths[:, None], table, 65535).astype(">u2")
        self.low, self.high = (np.ascontiguousarray(x).view(f"S{2 * self.longest}").ravel() for x in (table, above))
        self.ranks = np.append(vocabulary.ranks, NO_EDGE).astype(np.int64)
        self.known, self.flat, self.starts = Numbered(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _numbers(self, codes: np.ndarray) -> np.ndarray:
        """Letters as numbers from 2; 1 stands for every letter that no piece has."""
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[at] == codes, at + 2, 1)

    def _suffix_order(self, numbers: np.ndarray) -> np.ndarray:
        """Suffixes in the order of their first letters, by doubling a prefix of four until it covers a piece."""
        padded = np.append(numbers, np.zeros(3, np.uint16)).astype(np.uint64)
        key = sum(padded[i:i + len(numbers)] << np.uint64(48 - 16 * i) for i in range(4))
        width = 4
        while True:
            order = np.argsort(key)
            if width >= self.longest:
                return order
            ordered = key[order]
            rank = np.empty(len(key), np.uint64)
            rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
            key = (rank << np.uint64(32)) | np.append(rank[width:], np.zeros(min(width, len(rank)), np.uint64))
            width *= 2

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id of the piece at each (position, length), or -1, and the longest length at each position.

        Chunks are separated by code 0.
        """
        numbers = np.where(codes == 0, 0, self._numbers(codes)).astype(np.uint16)
        padded = np.append(numbers, np.zeros(self.longest, np.uint16)).astype(">u2")
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.longest)[:len(codes)]).view(f"S{2 * self.longest}").ravel()
        order = self._suffix_order(numbers)
        sorted_suffixes = suffixes[order]
        low, high = np.searchsorted(sorted_suffixes, self.low), np.searchsorted(sorted_suffixes, self.high, "right")
        many = high - low
        piece = np.repeat(np.arange(len(many)), many)
        at = order[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
        table = np.full((len(codes), self.longest + 1), -1, np.int32)
        table[at, self.lengths[piece]] = self.ids[piece]
        span = np.ones(len(codes), np.int64)
        span[at] = self.lengths[piece]  # pieces come by length, so the longest one stays
        return table, span

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in one array, and where each chunk's ids start (with the end last)."""
        text = "\0".join(chunks).replace(" ", _SPACE) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
        # A zero within a chunk would look like a separator.
        sizes = np.array([len(c) for c in chunks])
        ends = np.cumsum(sizes + 1) - 1
        stray = codes == 0
        stray[ends] = False
        codes[stray] = 1
        table, span = self.edges(codes)
        letters = np.delete(np.arange(len(codes)), ends)
        owner = np.repeat(np.arange(len(chunks)), sizes)

        # Nothing merges across a position that no edge spans, so chunks split there.
        reach = np.maximum.accumulate(np.arange(len(codes)) + span)
        cut = np.ones(len(letters), bool)
        cut[1:] = (owner[1:] != owner[:-1]) | (reach[letters[1:] - 1] <= letters[1:])
        group = np.cumsum(cut) - 1
        length = self._relax(letters, group, table)
        start = letters[length > 0]
        length = length[length > 0]

        ids = table[start, length]
        ids[stray[start]] = -1
        unknown = np.flatnonzero(ids < 0)
        repeat = np.ones(len(ids), np.int64)
        spelled = {}
        for i in unknown:
            code = 0 if stray[start[i]] else int(codes[start[i]])
            spelled[int(i)] = self.v.bytes[list(chr(code).encode("utf-8", "replace"))]
            repeat[i] = len(spelled[int(i)])
        places = np.cumsum(repeat) - repeat
        flat = np.repeat(ids, repeat)
        for i, values in spelled.items():
            flat[places[i]:places[i] + len(values)] = values
        chunk_of = owner[np.searchsorted(letters, start)]
        return flat, np.concatenate([[0], np.cumsum(np.bincount(chunk_of, repeat, len(chunks)).astype(np.int64))])

    def _relax(self, letters: np.ndarray, group: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Symbol length at each letter that starts a symbol after all merges, else 0."""
        result = np.ones(len(letters), np.int64)
        sizes = np.bincount(group) if len(group) else np.zeros(0, int)
        bounds = np.cumsum(sizes)
        for g in np.flatnonzero(sizes > LONG):
            span = slice(bounds[g] - sizes[g], bounds[g])
            result[span] = self._relax_long(int(letters[span.start]), int(sizes[g]), table)
        alive = np.flatnonzero((sizes[group] > 1) & (sizes[group] <= LONG))
        groups, starts, lengths = group[alive], letters[alive], np.ones(len(alive), np.int64)
        while len(alive) > 1:
            joined = np.minimum(lengths[:-1] + lengths[1:], self.longest + 1)
            fits = (groups[:-1] == groups[1:]) & (joined <= self.longest)
            cost = self.ranks[table[starts[:-1], np.where(fits, joined, 0)]]  # no piece has length 0
            cost = np.append(cost, NO_EDGE) * len(alive) + np.arange(len(alive))
            first = np.flatnonzero(np.diff(groups, prepend=-1))
            best = np.minimum.reduceat(cost, first)
            done = best // len(alive) == NO_EDGE
            chosen = best[~done] % len(alive)
            lengths[chosen] += lengths[chosen + 1]
            result[alive[chosen]] = lengths[chosen]
            result[alive[chosen + 1]] = 0
            keep = np.repeat(~done, np.diff(np.append(first, len(alive))))
            keep[chosen + 1] = False
            alive, groups, starts, lengths = alive[keep], groups[keep], starts[keep], lengths[keep]
        return result

    def _relax_long(self, at: int, size: int, table: np.ndarray) -> np.ndarray:
        """The same for one run of letters from position ``at``, with the edges in a heap."""
        length, before, after = [1] * size, list(range(-1, size - 1)), list(range(1, size + 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < size and length[i] + length[j] <= self.longest and (r := int(self.ranks[table[at + i, length[i] + length[j]]])) != NO_EDGE:
                heapq.heappush(heap, (r, i, length[i], length[j]))

        for i in range(size):
            offer(i)
        while heap:
            _, i, own, other = heapq.heappop(heap)
            j = after[i]
            if length[i] != own or j >= size or length[j] != other:
                continue
            length[i], length[j], after[i] = own + other, 0, after[j]
            if after[j] < size:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return np.array(length)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; none for null and empty texts."""
        if len(self.known) > KNOWN:
            self.known, self.flat, self.starts = Numbered(), self.flat[:0], self.starts[:1]
        old = len(self.known)
        words = [np.fromiter(map(self.known.__getitem__, self.chunk.findall(" " + t.replace(_SPACE, " "))), np.int64) if t else np.zeros(0, np.int64) for t in texts]
        counts = [len(w) for w in words]
        word = np.concatenate(words) if words else np.zeros(0, np.int64)
        if len(self.known) > old:
            new = list(islice(self.known, old, None))
            part = np.cumsum([len(c) for c in new]) // AT_ONCE
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(new)]):
                flat, starts = self.encode_chunks(new[a:b])
                self.flat, self.starts = np.append(self.flat, flat), np.append(self.starts, self.starts[-1] + starts[1:])
        flat, starts = self.flat, self.starts
        sizes = np.diff(starts)[word] if len(word) else word
        ends = np.cumsum(sizes)
        values = flat[np.repeat(starts[:-1][word] - ends + sizes, sizes) + np.arange(ends[-1])] if len(word) else flat
        last = np.cumsum(np.array(counts, np.int64))
        offsets = np.concatenate([[0], np.where(last > 0, np.append(0, ends)[last], 0)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def decoder(vocabulary: Vocabulary):
    """A function from an Arrow array of id lists to texts. Ids outside the vocabulary and control pieces give nothing."""
    written = [p.replace(_SPACE, " ").encode() if plain else b"" for p, plain in zip(vocabulary.pieces, vocabulary.plain)]
    for value, i in enumerate(vocabulary.bytes):
        written[i] = bytes([value])
    nothing = len(written)
    letters = np.frombuffer(b"".join(written), np.uint8)
    sizes = np.array([*map(len, written), 0])
    starts = np.cumsum(sizes) - sizes

    def decode(lists: pa.ListArray) -> list[str]:
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > nothing), nothing, ids)
        size = sizes[ids]
        ends = np.append(0, np.cumsum(size))
        text = letters[np.repeat(starts[ids] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        bounds = ends[np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))].tolist()
        return [text[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in pairwise(bounds)]

    return decode


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) and ``token_ids`` (array of int) of each whole text.

    Null and empty texts have no ids. Repeated rows each get a row; an empty table gives an empty result.
    """
    encoder = None

    def work(texts: list[str | None]) -> dict[str, pa.Array]:
        nonlocal encoder
        encoder = encoder or Encoder(vocabulary)
        return {"token_ids": encoder.encode(texts)}

    return map_texts(docs, text, docs.columns if keep is None else keep, "token_ids array<int>", work, rows=1000)


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) and ``decoded``, the text of each list of ids; null lists give an empty text."""
    decode = None

    def work(lists: pa.ListArray) -> dict[str, list[str]]:
        nonlocal decode
        decode = decode or decoder(vocabulary)
        return {"decoded": decode(lists)}

    return map_texts(encoded, ids, encoded.columns if keep is None else keep, "decoded string", work, as_arrow=True)
