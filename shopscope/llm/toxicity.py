"""Toxicity scores from a factorization machine over hashed terms.

The machine gives each term a weight and a short vector; the product of two terms' vectors is the
weight of seeing both in one text. It so learns that an insult beside the mention of a group counts
for more than either alone, which a sum of single weights can't express.

It is fitted on a bounded sample of labelled texts. Every hashed term of theirs is weighed. Terms that are as
frequent in toxic texts as chance would have it get no weight, and all others do, however many there are.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from shopscope.llm.shared import map_texts

#: Labelled texts that the model is fitted on, at most.
SAMPLE = 8_000
BUCKETS = 1 << 22
#: Standard deviations from chance at which a term counts.
EVIDENCE = 3.0
FACTORS = 4

_TERM = re.compile(r"[^\W_]+")


def words(text: str | None) -> set[str]:
    return set(_TERM.findall((text or "").lower()))


def term_buckets(word: str) -> tuple[int, int]:
    """Hashes of a word and of its stem, taken as the first four letters and marked as such."""
    return zlib.crc32(word.encode()) % BUCKETS, zlib.crc32(f"{word[:4]}*".encode()) % BUCKETS


def bag(text: str | None) -> list[int]:
    """The distinct hashed terms of a text."""
    return sorted({b for w in words(text) for b in term_buckets(w)})


@dataclass
class FactorizationMachine:
    """``buckets`` of the features, with a bias, a weight and a factor vector for each."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds for a matrix of features (texts x features, 0 or 1)."""
        both = x @ self.factors
        return self.bias + x @ self.weights + 0.5 * (both**2 - x @ self.factors**2).sum(1)

    def scorer(self):
        """A function from texts to scores between 0 and 1."""
        place = {int(b): i for i, b in enumerate(self.buckets)}
        known: dict[str, list[int]] = {}

        def score(texts: list[str | None]) -> np.ndarray:
            x = np.zeros((len(texts), len(place)), np.float32)
            for row, text in zip(x, texts):
                for word in words(text):
                    at = known.get(word)
                    if at is None:
                        at = [place[b] for b in term_buckets(word) if b in place]
                        if len(known) < 500_000:
                            known[word] = at
                    for i in at:
                        row[i] = 1
            return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))

        return score


def fit_machine(every: np.ndarray, lengths: np.ndarray, labels: np.ndarray, evidence: float = EVIDENCE, factors: int = FACTORS,
                steps: int = 300, rate: float = 0.05, penalty: float = 5e-3, rare: float = 4.0, seed: int = 0) -> FactorizationMachine:
    """Fit by Adam on the logistic loss. ``every`` holds the texts' distinct term
    buckets one after the other, ``lengths`` how many each text has.

    A term is left out only if its number of toxic texts lies within ``evidence`` standard deviations of chance.
    Toxic texts are the rare class and count ``rare`` times.
    """
    labels = labels.astype(np.float32)
    found, at = np.unique(every, return_inverse=True)
    has = np.bincount(at, minlength=len(found))
    toxic = np.bincount(at, np.repeat(labels, lengths), len(found))
    share = (labels.sum() + 1) / (len(labels) + 2)
    lift = (toxic - share * has) / np.sqrt(share * (1 - share) * has + 1)
    chosen = np.flatnonzero(np.abs(lift) > evidence)
    place = np.full(len(found), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(lengths), len(chosen)), np.float32)
    row, column = np.repeat(np.arange(len(lengths)), lengths), place[at]
    x[row[column >= 0], column[column >= 0]] = 1

    emphasis = np.where(labels > 0, rare, 1)
    rng = np.random.default_rng(seed)
    machine = FactorizationMachine(found[chosen], float(np.log(share / (1 - share))), np.zeros(len(chosen), np.float32),
                                   rng.normal(0, 0.01, (len(chosen), factors)).astype(np.float32))
    state = {k: (0.0, 0.0) for k in ("bias", "weights", "factors")}
    for step in range(1, steps + 1):
        gap = ((1 / (1 + np.exp(-np.clip(machine.margin(x), -30, 30))) - labels) * emphasis / max(len(labels), 1)).astype(np.float32)
        both, pull = x @ machine.factors, x.T @ gap
        slopes = {"bias": float(gap.sum()), "weights": pull + penalty * machine.weights / 10,
                  "factors": x.T @ (gap[:, None] * both) - pull[:, None] * machine.factors + penalty * machine.factors}
        for name, slope in slopes.items():
            mean, square = state[name]
            state[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            setattr(machine, name, getattr(machine, name) - move)
    return machine


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic", sample: int = SAMPLE) -> FactorizationMachine:
    """A machine fitted on at most ``sample`` labelled texts outside the held-out fifth.

    The sample takes the ids with the smallest hashes, so it is uniform and the same in each run. Only
    the hashed terms of these texts reach the driver. Without usable labels every score is 0.5.
    """
    usable = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col(doc_id)))
    chosen = usable.groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(sample)
    texts = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_id")).select("_id", "_label", F.col(text).alias("_text"))
    bags = map_texts(texts, "_text", ["_id", "_label"], "terms array<int>", lambda batch: {"terms": [bag(t) for t in batch]})
    rows = bags.orderBy("_id").limit(2 * sample).toArrow()
    terms = rows["terms"].combine_chunks()
    return fit_machine(terms.flatten().to_numpy(), terms.value_lengths().to_numpy(), rows["_label"].to_numpy())


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) and ``toxicity``, the chance from 0 to 1 that a text is toxic.

    The text is the only input. Null and empty texts get the score of a text without known terms.
    Repeated rows each get a row; an empty table gives an empty result.
    """
    score = None

    def work(texts: list[str | None]) -> dict[str, np.ndarray]:
        nonlocal score
        score = score or machine.scorer()
        return {"toxicity": score(texts).astype(float)}

    return map_texts(docs, text, docs.columns if keep is None else keep, "toxicity double", work)
