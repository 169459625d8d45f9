"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lakepipe.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def best(docs, items, top=10):
    counted = [(i, terms(text)) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    found = []
    for item, text in set(items):
        wanted = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counted) + 1))) for t in wanted}
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            scores.append((-sum(k * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in wanted.items()), doc_id is None, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables():
    """Made-up words, some common; copies, ties, odd characters, long, empty and null texts."""
    draw = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["Ünï", "漢字", "İx", "a_b", "É9"]
    docs = [(k, " ".join(draw.choice(words[: draw.choice((8, 30, 65))]) for _ in range(draw.randint(1, 60)))) for k in range(400)]
    docs += [(k + 1000, docs[3][1].upper()) for k in range(30)] + [(2000, "w1 " * 5000), (2001, None), (2002, ""), (2003, " .,"), docs[5], (None, docs[5][1])]
    items = [(k, " ".join(draw.choice(words) for _ in range(12))) for k in range(25)] + [(50, None), (51, ""), (52, "unknown"), (1, "w1 w1\x7fw2"), (1, "w1 w1\x7fw2")]
    return docs, items


@pytest.mark.parametrize("cells, block", [(1 << 23, 20_000), (3000, 20)])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, tables, cells, block):
    monkeypatch.setattr(lexical_search, "TREE_CELLS", cells)
    docs, items = tables
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item string, n long").repartition(3)
    found = lexical_search.best_documents(frame, spark.createDataFrame(items, "item_id long, text string"), block_terms=block)
    expected = best(docs, items)
    got = found.collect()
    assert sorted((tuple(r) for r in got), key=str) == expected


def test_search_leaves_out_subtrees(tables):
    """Where one document fits far better than others, most leaves stay unseen."""
    import numpy as np

    n_docs, n_terms = 2000, 50
    draw = np.random.default_rng(1)
    has = draw.random((n_docs, n_terms)) < np.linspace(0.5, 0.02, n_terms)
    doc, term = np.nonzero(has)
    starts = np.concatenate(([0], np.cumsum(has.sum(axis=1))))
    tree = lexical_search.DocumentTree(starts, term, np.ones(len(term), np.int64), np.full(n_docs, 100), n_terms)
    item = lexical_search.Item(0, np.array([1, 40]), np.array([10, 9000]))
    both = int((10**9 // 1800) * 9010)
    seen = sum(len(docs) for docs, _ in tree.search(item, both))
    leaves = sum(not below for below in tree.children)
    assert seen == (has[:, 1] & has[:, 40]).sum()
    assert leaves > 20 and sorted(tree.docs) == list(range(n_docs))


def test_empty_tables_give_nothing(spark, tables):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(tables, ("doc_id", "item_id")))
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
