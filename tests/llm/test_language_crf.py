"""Labelling languages: probabilities against all label sequences, and accuracy on made-up languages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from lakepipe.llm import language_crf as crf

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["schi", "ver", "ung", "eit", "lo"], "cc": ["дом", "ка", "ти", "ре"]}


def sentence(lang: str, seed: int, n: int) -> str:
    """Words of a made-up language."""
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, sentence(lang, k, 80), lang, 1) for k in range(60) for lang in SYLLABLES] + [(None, None, "aa", 1), (7, "x", None, 1)]
    return crf.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score int"))


@pytest.mark.parametrize("piece", [2, 3, 256])
def test_probabilities_equal_sums_over_all_sequences(monkeypatch, piece):
    monkeypatch.setattr(crf, "PIECE_WORDS", piece)
    draw = np.random.default_rng(2)
    scores, go, start = draw.normal(size=(9, 3)), draw.normal(size=(3, 3)), draw.normal(size=3)
    fresh = np.array([1, 0, 0, 0, 0, 1, 1, 0, 0], bool)
    likely, transitions = crf.forward_backward(scores, fresh, go, start, True)
    expected, counts, total = np.zeros((9, 3)), np.zeros((3, 3)), 0.0
    for labels in itertools.product(range(3), repeat=9):
        value = sum(scores[t, y] + (start[y] if fresh[t] else go[labels[t - 1], y]) for t, y in enumerate(labels))
        weight = np.exp(value)
        total += weight
        expected[np.arange(9), labels] += weight
        for t in np.flatnonzero(~fresh):
            counts[labels[t - 1], labels[t]] += weight
    np.testing.assert_allclose(likely, expected / total, rtol=1e-6)
    np.testing.assert_allclose(transitions, counts / total, rtol=1e-6)


def test_unseen_texts_and_switches_are_labelled(spark, model):
    whole = [(k, sentence(lang, 1000 + k, 30), lang) for k in range(40) for lang in SYLLABLES]
    docs = spark.createDataFrame([(*row, "mine") for row in whole], "doc_id long, text string, expected string, spans string")
    found = crf.label_languages(docs, model).collect()
    assert len(found) == len(whole)
    assert sum(r.lang_pred == r.expected for r in found) >= 0.97 * len(whole)
    assert all(0 <= r.score <= 1 for r in found)

    parts = [sentence("bb", 1, 12), sentence("cc", 2, 30), sentence("aa", 3, 12)]
    mixed = spark.createDataFrame([(" 12, ".join(parts),)], "text string")
    row = crf.label_languages(mixed, model).first()
    assert row.lang_pred == "cc"
    assert [s.lang for s in row.spans] == ["bb", "cc", "aa"]
    assert abs(row.spans[1].begin - len(parts[0]) - 5) < 25


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 -- ́"), (None, "kalo"), (None, "kalo"), (5, "KALO mitu " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = crf.label_languages(docs, model).collect()
    assert sorted((r.lang_pred, r.score > 0, bool(r.spans)) for r in found) == [("aa", True, True)] * 3 + [("und", False, False)] * 3
    assert crf.label_languages(docs.limit(0), model).count() == 0
    assert crf.label_languages(docs.select("text"), model).columns == ["lang_pred", "score", "spans"]
    nothing = crf.learn_languages(docs.selectExpr("doc_id", "text", "string(null) as lang"))
    assert {r.lang_pred for r in crf.label_languages(docs, nothing).collect()} == {"und"}
    one = crf.learn_languages(docs.selectExpr("doc_id", "text", "'only' as lang"))
    assert {r.lang_pred for r in crf.label_languages(docs, one).collect()} == {"und", "only"}
