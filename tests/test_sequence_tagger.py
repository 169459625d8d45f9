"""The sequence tagger: labels against all sequences, and mentions it never saw."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import numpy as np

from lakepipe.operators import sequence_tagger as st
from lakepipe.plans import models

ANSWERS = (
    "run_id long, responded_at timestamp_ntz, text string, "
    "entities array<struct<Text string, Type string, Score double, BeginOffset int, EndOffset int>>"
)


def _answer(run: int, brand: str, item: str, colour: str):
    """A made-up product name with its brand, item and colour; colours are never confident."""
    text = f"{brand} - {item} - {colour}"
    at = len(brand) + 3
    mentions = [
        (brand, "ORGANIZATION", 0.9, 0, len(brand)),
        (item, "COMMERCIAL_ITEM", 0.8, at, at + len(item)),
        (colour, "OTHER", 0.5, len(text) - len(colour), len(text)),
    ]
    return run, datetime(2026, 1, run), text, mentions


def test_best_labels_equal_all_sequences():
    random = np.random.default_rng(5)
    weights = random.normal(size=(st.SLOTS + 4, 3))
    _, features = st.tokens_of("Ab-9 x (")

    def score(labels):
        before = [st.START, *labels]
        return sum(weights[f, label].sum() + weights[st.SLOTS + last, label] for f, label, last in zip(features, labels, before))

    legal = [s for s in product(range(3), repeat=len(features)) if not any(b == st.INSIDE and a in (st.OUTSIDE, st.START) for a, b in zip((st.START, *s), s))]
    assert tuple(st.best_labels(weights, features)) == max(legal, key=score)
    assert st.best_labels(weights, st.tokens_of("")[1]) == []


def test_examples_hold_features_and_labels_for_all_passes(spark):
    examples = spark.createDataFrame([("Acme - Lamp", [("ORG", 0, 4)]), ("", [])], "text string, mentions array<struct<category string, begin_offset int, end_offset int>>")
    row = st._examples(examples, ["ORG", "ITEM"]).collect()
    assert [[list(labels) for labels in r.labels] for r in row] == [[[st.BEGIN, 0, 0], [0, 0, 0]]]
    assert (np.frombuffer(row[0].features, np.uint16).reshape(-1, st.FEATURES) == st.tokens_of("Acme - Lamp")[1]).all()


def test_finds_mentions_it_never_saw(spark, scratch):
    items = ["Desk Lamp", "Travel Mug", "Wall Clock", "Phone Case (Model A-1)", "USB-C Hub"]
    old = [_answer(1, brand, item, colour) for brand in ("Acme", "Borealis", "Cobalt") for item in items for colour in ("Red", "Blue")]
    new = [_answer(2, "Acme", "Garden Chair", "Red"), _answer(2, "Dunmore", "Paper Lantern (Model B-77)", "Green")]
    repeated = [(2, *old[0][1:]), (2, datetime(2026, 1, 2), "  ", [])]
    rows = models.evaluate_on_new_texts(spark.createDataFrame(old + new + repeated, ANSWERS), f"{scratch}/model").collect()
    found = {(r.category, r.seen): (r.mentions, r.predicted, r.correct) for r in rows}
    assert found == {("ORGANIZATION", True): (1, 1, 1), ("ORGANIZATION", False): (1, 1, 1), ("COMMERCIAL_ITEM", False): (2, 2, 2)}
    # The saved model tags later texts; null and empty ones have no mentions.
    texts = spark.createDataFrame([("Elmwood - Desk Lamp - Red",), (None,), ("",)], "text string")
    assert {(r.category, r.mention, r.begin_offset) for r in st.tag(texts, f"{scratch}/model").collect()} == {
        ("ORGANIZATION", "Elmwood", 0), ("COMMERCIAL_ITEM", "Desk Lamp", 10)}


def test_nothing_to_learn_from(spark, scratch):
    st.train(spark.createDataFrame([], ANSWERS), f"{scratch}/empty")
    assert st.tag(spark.createDataFrame([("Acme - Lamp",)], "text string"), f"{scratch}/empty").count() == 0
