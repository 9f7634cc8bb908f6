import hashlib
import random
from collections import defaultdict

import pytest

from shopscope.llm.prefix_trie import ZFastTrie, conversation_paths, end_digests, prefix_hashes, prefix_trie, two_fattest


def plain_trie(conversations):
    """Nodes by listing every opening of every conversation: (depth, members' smallest, parent's, counts, saved bytes, ends)."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
        ends[tuple(turns)].append(i)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
        rows.append((own[0], len(path), members[path[:-1]][0] if path else None, len(own), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def found_trie(turns, every=None):
    paths = conversation_paths(turns, every)
    nodes = prefix_trie(paths).join(end_digests(paths), "node", "left").fillna(hashlib.sha256(b"").hexdigest(), ["ends_sha256"])
    rows = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
    return sorted(map(tuple, rows.collect()), key=str)


def made_up_conversations(n, seed):
    """Conversations made up for the test, of few different turns, so that many share long openings."""
    rng = random.Random(seed)
    return {i: [("user" if d % 2 == 0 else "assistant", rng.choice(["a", "bb", "ünï"])) for d in range(rng.choice([0, 1, 2, 3, 6, 11]))] for i in range(n)}


def test_two_fattest_depths():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_search_finds_where_a_path_leaves():
    """Paths that end on, inside and below runs, against a walk down the trie."""
    rng = random.Random(5)
    trie, known = ZFastTrie(), set()
    for _ in range(600):
        path = [bytes([rng.randrange(2)])] * rng.randrange(9) + [bytes([rng.randrange(3)]) for _ in range(rng.randrange(5))]
        hashes = prefix_hashes(path)
        node, depth = trie.root, 0
        while depth == node.end and depth + 1 < len(hashes) and hashes[depth + 1] in node.below:
            node = node.below[hashes[depth + 1]]
            while depth < min(node.end, len(hashes) - 1) and node.hashes[depth + 1] == hashes[depth + 1]:
                depth += 1
        assert trie.exit_node(hashes) is node
        trie.insert(hashes, [1] * len(path), 1, 0)
        known.update(hashes)
        assert all(trie.handles[run.handle] is run for run in trie.handles.values())
    assert {r[0] for r in trie.nodes()} == known


@pytest.mark.parametrize("n", [0, 1, 3, 300])
def test_matches_all_openings(spark, n):
    made_up = made_up_conversations(n, n)
    turns = spark.createDataFrame([(i, d, *t) for i, c in made_up.items() for d, t in enumerate(c)], "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(i,) for i in made_up], "conv_id long")
    assert found_trie(turns, every) == (plain_trie(made_up) if n else [])


def test_openings_that_cross_partitions(spark):
    """One long opening shared by all, so that every partition holds a piece of the same path."""
    made_up = {i: [("user", "opening")] * (i % 40) + [("user", str(i % 7))] * (i % 3) for i in range(400)}
    turns = spark.createDataFrame([(i, d, *t) for i, c in made_up.items() for d, t in enumerate(c)], "conv_id long, turn long, role string, text string")
    assert found_trie(turns) == plain_trie({i: c for i, c in made_up.items() if c})


def test_odd_rows(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, None), (2, None, "", ""), (None, 1, "user", "lost"), (3, 5, "user", "x" * 100_000),
            (3, 5, "user", "x" * 100_000), (4, 2, "b", "z"), (4, 2, "a", "z")]
    turns = spark.createDataFrame([(*r, b"", 7) for r in rows], "conv_id long, turn long, role string, text string, node binary, n int")
    expected = {1: [("", ""), ("user", "b")], 2: [("", "")], 3: [("user", "x" * 100_000)] * 2, 4: [("a", "z"), ("b", "z")]}
    assert found_trie(turns) == plain_trie(expected)
