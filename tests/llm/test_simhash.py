import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shopscope.llm.simhash import _link_buckets, drop_near_duplicates, fingerprint_links, fingerprints, midpoint_links, near_duplicates


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=4):
    """Smallest id reachable, by comparing all pairs."""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in prints}


def test_fingerprints_match_the_definition():
    texts = [None, "", " \t", "One two", "a b c d e A B C D e", "ÄÖ ä é X Y Z w", "w " * 3000, " ".join(map(str, range(700)))]
    assert fingerprints(texts, 4).tolist() == [plain_fingerprint(t) for t in texts]


def test_components_match_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == components(prints)


@pytest.mark.parametrize("crowd", [10_000, 25])
def test_dense_groups_and_chains_stay_connected(spark, crowd):
    """Entries drawn around a few centres, with a chain in which each step flips four more bits."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(60)}
    chain = rng.getrandbits(64)
    values |= {chain ^ ((1 << 4 * i) - 1) for i in range(12)}
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    entries = spark.createDataFrame([(v, 1) for v in signed], "fingerprint long, copies long")
    links = fingerprint_links(entries, 4, pivots=8, crowd=crowd).collect()
    at = {v: i for i, v in enumerate(signed)}
    assert all((values[at[r["a"]]] ^ values[at[r["b"]]]).bit_count() <= 4 for r in links)
    from shopscope.llm.simhash import smallest_reachable

    frame = spark.createDataFrame([(r["a"], r["b"]) for r in links], "a long, b long")
    nodes = spark.createDataFrame([(v, i) for v, i in at.items()], "node long, rank long")
    found = {at[r["node"]]: r["label"] for r in smallest_reachable(frame, nodes).collect()}
    expected = components(dict(enumerate(values)))
    assert {i: found.get(i, i) for i in expected} == expected


def test_buckets_may_span_batches():
    """A bucket of three, one of twelve that is too large, and one of two, in batches of any size."""
    keys = [1] * 3 + [2] * 12 + [3] * 2
    for size in range(1, 18):
        rows = [(0, k, 2 * i) for i, k in enumerate(keys)]
        batches = (pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + size])], ["choice", "bits", "fingerprint"]) for i in range(0, 17, size))
        found = [r for b in _link_buckets(np.array([5]), 64, 5)(batches) for r in b.to_pylist()]
        assert sorted(r["a"] for r in found if r["b"] is None) == [2 * i for i in range(3, 15)]
        assert sorted((r["a"], r["b"]) for r in found if r["b"] is not None) == [(0, 2), (0, 4), (30, 32)]


@pytest.mark.parametrize("distance", [3, 4])
def test_midpoints_connect_the_same_entries(spark, distance):
    rng = random.Random(distance)
    centre = rng.getrandbits(63)
    values = sorted({centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 9))) for _ in range(60)})
    links = midpoint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= distance for r in links)
    linked = {v: v for v in values}
    for _ in values:
        for r in links:
            linked[r["a"]] = linked[r["b"]] = min(linked[r["a"]], linked[r["b"]])
    assert linked == {v: values[i] for v, i in zip(values, components(dict(enumerate(values)), distance).values())}


def test_links_grow_with_the_group_not_with_its_pairs(spark):
    """Near copies that each occur once, so that no frequent fingerprint marks their group."""
    rng = random.Random(1)
    centre = rng.getrandbits(63)

    def links(n):
        values = set()
        while len(values) < n:
            values.add(centre ^ sum(1 << b for b in rng.sample(range(63), 3)))
        return fingerprint_links(spark.createDataFrame([(v, 1) for v in values], "fingerprint long, copies long")).count()

    assert links(500) < 15 * 500 and links(2000) < 15 * 2000


def test_odd_rows(odd_docs):
    found = near_duplicates(odd_docs)
    assert found.count() == odd_docs.count()
    ids = {r["doc_id"]: r["component_id"] for r in found.where("doc_id is not null").collect()}
    assert ids[2] == 1 and ids[11] == 1 and ids[4] == ids[5] == 3 and ids[7] == 6 and ids[8] == 8
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 3, 6, 8, 9, 10, None}
    assert near_duplicates(odd_docs.limit(0)).count() == 0
    assert near_duplicates(odd_docs.where(F.col("doc_id").isNull())).where("component_id is null").count() == 2
