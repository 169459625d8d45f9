"""Connected components and Jaccard links against brute force."""

from __future__ import annotations

import random
from itertools import combinations

from lakepipe import workspace
from lakepipe.operators.graph import connected_components, jaccard_links


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {x for e in edges for x in e}
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    workspace.shared_root(spark)
    rng = random.Random(7)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100, 101), (101, 102), (102, 100)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = {n: c for n, c in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected


def test_long_chain_converges(spark):
    edges = [(i, i + 1) for i in range(200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert set(got.values()) == {0} and len(got) == 201


def test_jaccard_links_match_all_pairs(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(14)]
    sets = {}
    for i in range(80):
        base = rng.sample(vocab, rng.randint(1, 12))
        sets[f"s{i:02d}"] = sorted(set(base))
    # near copies: drop or add one word
    for i in range(20):
        src = sets[f"s{i:02d}"]
        sets[f"c{i:02d}"] = sorted(set(src[1:] + ["w99"] if len(src) > 9 else src))
    # long sets (18 to 24 tokens) that differ in two or more tokens
    long_vocab = [f"l{i}" for i in range(30)]
    for i in range(30):
        base = rng.sample(long_vocab, rng.randint(18, 24))
        sets[f"L{i:02d}"] = sorted(base)
        if i % 3 == 0:
            sets[f"M{i:02d}"] = sorted(base[2:] + ["x1", "x2"])
        if i % 3 == 1:
            sets[f"M{i:02d}"] = sorted(base[1:] + ["x1"])
    sets["dup1"] = sets["s00"]
    sets["dup2"] = sets["L01"]
    df = spark.createDataFrame(list(sets.items()), "id string, tokens array<string>")
    got = {tuple(r) for r in jaccard_links(df, 0.9).collect()}
    expected = set()
    for a, b in combinations(sorted(sets), 2):
        x, y = set(sets[a]), set(sets[b])
        if len(x & y) * 10 >= 9 * len(x | y):
            expected.add((a, b))
    # Every edge is a similar pair, and the edges give the same components.
    assert got <= expected
    assert _union_find(got) == _union_find(expected)
    assert any(a.startswith("L") and b.startswith("M") for a, b in got)
