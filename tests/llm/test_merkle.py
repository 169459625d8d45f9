"""The dataset's hash tree against one built node by node in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lakepipe.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, pos long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's neighbours on the way up."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [(nodes[k : k + 2], below[k : k + 2]) for k in range(0, len(nodes), 2)]
        for hashes, leaves in pairs:
            for leaf in leaves[0]:
                paths[leaf].append(("", "".join(hashes[1:])))
            for leaf in leaves[1] if len(leaves) > 1 else []:
                paths[leaf].append((hashes[0], ""))
        nodes, below = [sha(*hashes) for hashes, _ in pairs], [sum(leaves, []) for _, leaves in pairs]
    return nodes[0], paths


def leaf(row, n_chars) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, n_chars, row.text)))


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_a_tree_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    monkeypatch.setattr(merkle, "BROADCAST_NODES", 10 if levels == 1 else 1000)
    langs = ["en"] * 9 + ["", None, "é", None, "z"]
    rows = [(k * 7 % 41, f"text {k} é" if k % 5 else None, langs[k % len(langs)], "s" if k % 3 else None, k if k % 4 else None, "x", 1) for k in range(41)]
    rows += [rows[1], rows[1], (None, "", "en", None, None, None, None), (90, "", "only", "s", 3, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("arrived", F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = merkle.dataset_manifest(docs, received={"n_chars": "arrived"}).withColumn("digest", merkle.proof_digest(F.col("proof")))

    groups: dict = {}
    for row in docs.collect():
        groups.setdefault(row.lang, []).append(((row.doc_id is not None, row.doc_id or 0, leaf(row, row.n_chars)), row))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for group in groups.values():
        group.sort(key=lambda pair: pair[0])
    trees = [tree([key[2] for key, _ in groups[lang]]) for lang in order]
    root, above = tree([subroot for subroot, _ in trees])
    expected = []
    for lang, (subroot, paths), higher in zip(order, trees, above):
        for (key, row), path in zip(groups[lang], paths):
            node = leaf(row, row.arrived)
            for left, right in path + higher:
                node = sha(left, node, right)
            expected.append((row.doc_id, key[2], subroot, root, node, node == root, sha(*(a + b for a, b in path + higher))))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.folded_root, r.verified, r.digest) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r[5] for r in got} == {True, False}


def test_manifest_of_an_empty_table_is_empty(spark):
    assert merkle.dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
