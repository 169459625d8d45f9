"""An entity tagger that learns how mentions look, so that it also finds names it never saw.

Each category has a structured perceptron: it labels the tokens of a text as
outside, at the beginning of or inside a mention, by the token, its
neighbours, their shapes and the label before, and takes the best sequence
as a whole (Viterbi).  Training passes run over shards of the texts at once;
after each pass the shards' weights are averaged and start the next one.

Detectors also score their answers.  How often a category's mentions, and
those with a certain text, were confident decides which ones are kept.

The model is a folder with two tables, ``weights`` and ``confidence``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..functions.entities import CONFIDENCE_THRESHOLD

MENTION = ["category", "mention", "begin_offset", "end_offset"]
TOKEN = re.compile(r"\w+|[^\w\s]")
OUTSIDE, BEGIN, INSIDE, START = range(4)
#: Features share this many rows of weights, so a category's model has a fixed size; the label before has its own rows.
SLOTS = 1 << 16
#: Features of a token.
FEATURES = 10
TEXTS_A_SHARD = 2_000
PASSES = 5
#: A text's own share of confident mentions weighs as much as its category's once it has been seen this often.
PRIOR_MENTIONS = 2


def _shape(token: str) -> str:
    return re.sub(r"(.)\1+", r"\1+", "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token))


def tokens_of(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The places of a text's tokens, and for each the slots of its features."""
    places = [m.span() for m in TOKEN.finditer(text)]
    # White space around punctuation tells a separator from a hyphen.
    words = [text[b:e].lower() if text[b].isalnum() else text[max(b - 1, 0) : e + 1] for b, e in places]
    shapes = [_shape(text[b:e]) for b, e in places]
    w, s = ["", "", *words, "", ""], ["", "", *shapes, "", ""]
    rows = []
    for i in range(2, len(places) + 2):
        found = (w[i], s[i], w[i - 1], w[i + 1], w[i - 2], w[i + 2], s[i - 1] + " " + s[i], s[i] + " " + s[i + 1], w[i - 1] + " " + w[i], w[i][-3:])
        rows.append([crc32(f"{k}{value}".encode("utf-8", "replace")) % SLOTS for k, value in enumerate(found)])
    return places, np.array(rows, dtype=np.int64)


def best_labels(weights: np.ndarray, features: np.ndarray) -> list[int]:
    """The sequence of labels with the highest score; ``INSIDE`` only follows ``BEGIN`` or ``INSIDE``."""
    if not len(features):
        return []
    (oo, ob, _), (bo, bb, bi), (io, ib, ii), (so, sb, _) = weights[SLOTS:].tolist()
    first, *rest = weights[features].sum(axis=1).tolist()
    # The best scores of sequences that end outside, at the beginning of or inside a mention.
    outside, begin, inside = so + first[OUTSIDE], sb + first[BEGIN], -math.inf
    back = []
    for score in rest:
        to_outside, from_o = max((outside + oo, OUTSIDE), (begin + bo, BEGIN), (inside + io, INSIDE))
        to_begin, from_b = max((outside + ob, OUTSIDE), (begin + bb, BEGIN), (inside + ib, INSIDE))
        to_inside, from_i = max((begin + bi, BEGIN), (inside + ii, INSIDE))
        outside, begin, inside = to_outside + score[OUTSIDE], to_begin + score[BEGIN], to_inside + score[INSIDE]
        back.append((from_o, from_b, from_i))
    ends = (outside, begin, inside)
    labels = [ends.index(max(ends))]
    for origin in reversed(back):
        labels.append(origin[labels[-1]])
    return labels[::-1]


def _labels(places: list[tuple[int, int]], spans: Iterable[tuple[int, int]]) -> list[int]:
    """The labels that ``spans`` give; of overlapping ones the longest counts."""
    labels = [OUTSIDE] * len(places)
    for begin, end in sorted(spans, key=lambda s: (s[0] - s[1], s)):
        inside = [i for i, (b, e) in enumerate(places) if b >= begin and e <= end]
        if inside and not any(labels[i] for i in inside):
            labels[inside[0]] = BEGIN
            for i in inside[1:]:
                labels[i] = INSIDE
    return labels


def _spans(places: list[tuple[int, int]], labels: list[int]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for (begin, end), label in zip(places, labels):
        if label == BEGIN:
            spans.append((begin, end))
        elif label == INSIDE:
            spans[-1] = (spans[-1][0], end)
    return spans


class _Learner:
    """One category's weights during a pass; ``average`` is their mean over all texts seen."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.late, self.seen = weights.copy(), np.zeros_like(weights), 1

    def learn(self, features: np.ndarray, right: list[int]) -> None:
        found = best_labels(self.weights, features)
        if found != right:
            for labels, step in ((right, 1.0), (found, -1.0)):
                slots = np.column_stack([features, SLOTS + np.array([START, *labels[:-1]])])
                at = (slots, np.array(labels)[:, None])
                np.add.at(self.weights, at, step)
                np.add.at(self.late, at, step * self.seen)
        self.seen += 1

    def average(self) -> np.ndarray:
        return self.weights - self.late / self.seen


def _examples(of_text: DataFrame, categories: list[str]) -> DataFrame:
    """Each text's features, and its right labels for each of ``categories``; texts without tokens are left out."""

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, mentions in zip(batch["text"], batch["mentions"]):
                places, features = tokens_of(text)
                if places:
                    spans = {category: [] for category in categories}
                    for m in mentions:
                        spans[m["category"]].append((m["begin_offset"], m["end_offset"]))
                    rows.append((text, features.astype(np.uint16).tobytes(), [bytes(_labels(places, found)) for found in spans.values()]))
            yield pd.DataFrame(rows, columns=["text", "features", "labels"])

    return of_text.mapInPandas(prepare, "text string, features binary, labels array<binary>")


def _pass(examples: DataFrame, model: dict[str, np.ndarray], shards: int) -> DataFrame:
    """Train on each shard from ``model`` on; the mean weights of all shards as (category, slot, outside, begin, inside)."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learners = {category: _Learner(weights) for category, weights in model.items()}
        for batch in batches:
            for slots, labels in zip(batch["features"], batch["labels"]):
                features = np.frombuffer(slots, np.uint16).reshape(-1, FEATURES)
                for category, right in zip(model, labels):
                    learners[category].learn(features, list(right))
        for category, learner in learners.items():
            weights = learner.average()
            used = np.flatnonzero(weights.any(axis=1))
            yield pd.DataFrame({"category": category, "slot": used, **dict(zip(("outside", "begin", "inside"), weights[used].T))})

    shard = examples.repartition(shards, F.xxhash64("text")).sortWithinPartitions(F.xxhash64("text", F.lit(1)), "text")
    learned = shard.mapInPandas(learn, "category string, slot long, outside double, begin double, inside double")
    return learned.groupBy("category", "slot").agg(*((F.sum(label) / shards).alias(label) for label in ("outside", "begin", "inside")))


def _model(weights: DataFrame, categories: Iterable[str] = ()) -> dict[str, np.ndarray]:
    """Weights by category; there are at most ``SLOTS`` rows for each of the detector's few categories."""
    model = {category: np.zeros((SLOTS + 4, 3)) for category in categories}
    for category, part in weights.toArrow().to_pandas().groupby("category"):
        model.setdefault(category, np.zeros((SLOTS + 4, 3)))[part["slot"]] = part[["outside", "begin", "inside"]]
    return model


def mentions_of(answers: DataFrame) -> DataFrame:
    """Each text's distinct mentions (``text`` and ``MENTION``), and whether any answer was ``confident`` of it."""
    found = answers.select("text", F.explode("entities").alias("e"))
    fields = zip(("Type", "Text", "BeginOffset", "EndOffset"), MENTION)
    found = found.select("text", *(F.col(f"e.{field}").alias(name) for field, name in fields), "e.Score")
    confident = F.coalesce(F.max(F.col("Score") > CONFIDENCE_THRESHOLD), F.lit(False))
    return found.groupBy("text", *MENTION).agg(confident.alias("confident"))


def train(answers: DataFrame, path: str) -> None:
    """Learn from recorded answers (``text``, ``entities``) and save the model in ``path``.

    Mentions without a category or offsets teach nothing; without any answer
    the model is empty and finds nothing.
    """
    spark = answers.sparkSession
    workspace.ship_package(spark)
    usable = F.col("category").isNotNull() & F.col("begin_offset").isNotNull() & F.col("end_offset").isNotNull()
    with workspace.temporary_copy(spark, mentions_of(answers).where(usable), "mentions") as mentions:
        mentions.groupBy("category", "mention").agg(F.count("*").alias("mentions"), F.count_if("confident").alias("confident")).write.parquet(f"{path}/confidence")
        categories = [row.category for row in mentions.select("category").distinct().orderBy("category").collect()]
        of_text = mentions.groupBy("text").agg(F.collect_list(F.struct("category", "begin_offset", "end_offset")).alias("mentions"))
        with workspace.temporary_copy(spark, _examples(of_text, categories), "examples") as examples:
            shards = mentions.select("text").distinct().count() // TEXTS_A_SHARD + 1
            model = {category: np.zeros((SLOTS + 4, 3)) for category in categories}
            for _ in range(PASSES - 1):
                model = _model(_pass(examples, model, shards), categories)
            _pass(examples, model, shards).write.parquet(f"{path}/weights")


def tag(texts: DataFrame, path: str) -> DataFrame:
    """The mentions (``text`` and ``MENTION``) that the model in ``path`` finds in the column ``text``, once for each row."""
    spark: SparkSession = texts.sparkSession
    workspace.ship_package(spark)
    model = _model(spark.read.parquet(f"{path}/weights"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                places, features = tokens_of(text)
                for category, weights in model.items():
                    rows += [(text, category, text[b:e], b, e) for b, e in _spans(places, best_labels(weights, features))]
            yield pd.DataFrame(rows, columns=["text", *MENTION])

    found = texts.select("text").mapInPandas(find, "text string, category string, mention string, begin_offset int, end_offset int")
    confidence = spark.read.parquet(f"{path}/confidence")
    by_category = confidence.groupBy("category").agg((F.sum("confident") / F.sum("mentions")).alias("share"))
    seen, sure = F.coalesce("mentions", F.lit(0)), F.coalesce("confident", F.lit(0))
    likely = (sure + PRIOR_MENTIONS * F.col("share")) / (seen + PRIOR_MENTIONS) > 0.5
    # The detector has only a few categories.
    judged = found.join(F.broadcast(by_category), "category").join(confidence, ["category", "mention"], "left")
    return judged.where(likely).select("text", *MENTION)
