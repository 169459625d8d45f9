"""Which language each word of a text is in, also where the language changes within it.

A linear-chain conditional random field scores every word for every language by
its first and last letters, its letter pairs and triples, and the languages whose
frequent words include it, and adds a learned score for going from one language
to the next.  Forward-backward then gives each word's probabilities in view of
the whole text.  Training texts are in one language each, so the model learns
from passages of several of them joined at random.

All words of many documents are handled as one chain in NumPy: a chain is cut
into pieces that go on side by side, after the product of each piece's
transitions told the others what comes in.  That is exact at any length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import workspace
from .text_batches import owners, slices

UNKNOWN = "und"
#: The model learns from about so many documents of each language, and from so many successive characters of each.
TRAINING_DOCS = 400
TRAINING_CHARS = 2000
#: Words in a training text, and in each of its passages on average.
TEXT_WORDS, PASSAGE_WORDS = 64, 16
TRAINING_TEXTS = 4096
EPOCHS = 4
BATCH_TEXTS = 128
FREQUENT_WORDS = 1000
#: Affixes and letter groups share so many weights by their hash.
WEIGHTS = 1 << 16
SLICE_BYTES = 2 << 20
PIECE_WORDS = 256
#: Letters whose features are scored at once.
SCORED_LETTERS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Letters of several texts in lower case; word i is ``letters[begins[i]:ends[i]]`` and belongs to ``text[i]``."""

    letters: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    #: Where each text begins in ``letters``.
    offsets: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    #: Hashes of frequent words, rising, and for each the languages that it is frequent in.
    lexicon: np.ndarray
    lexicon_languages: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: 2 for letters, 1 for marks that follow them, else 0; and its lower case if that is one character."""
    kinds = np.zeros(0x110000, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LM":
            kinds[code] = 2 if kind == "L" else 1
            small = chr(code).lower()
            lower[code] = ord(small) if len(small) == 1 else code
    return kinds, lower


def find_words(texts: list[str | None]) -> Words:
    """Runs of letters and marks with at least one letter."""
    kinds, lower = _characters()
    offsets = np.concatenate(([0], np.cumsum([len(text or "") + 1 for text in texts], dtype=np.int64)))
    # A line feed after each text keeps words apart.
    codes = np.frombuffer("".join(f"{text or ''}\n" for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = kinds[codes]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (kind > 0).view(np.int8)))))
    begins, ends = edges[::2], edges[1::2]
    if len(begins):
        real = np.maximum.reduceat(kind, begins) == 2
        begins, ends = begins[real], ends[real]
    return Words(lower[codes], begins, ends, np.searchsorted(offsets, begins, side="right") - 1, offsets)


def _hash(*parts: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(parts[-1]), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed


def word_hashes(words: Words) -> np.ndarray:
    """A number for each word that depends on all its letters."""
    if not len(words.begins):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.begins
    word = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = words.letters[words.begins[word] + place]
    return np.add.reduceat(_hash(letters.astype(np.uint64), place.astype(np.uint64)), np.cumsum(lengths) - lengths)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the weights that count for the words, and where each word's begin: affixes and groups of two or three letters."""
    lengths = words.ends - words.begins
    starts = np.concatenate(([0], np.cumsum(2 * lengths + 6)))
    found = np.zeros(starts[-1], np.uint32)
    word = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = words.begins[word] + place
    letters = words.letters

    def letter(step: int) -> np.ndarray:
        """The letter ``step`` places on; 0 behind the word's end."""
        return np.where(place + step < lengths[word], letters[np.minimum(at + step, len(letters) - 1)], 0).astype(np.uint64)

    one, two, three = (letter(step) for step in range(3))
    base = starts[word] + 2 * place
    found[base] = _hash(one, two) % np.uint64(WEIGHTS)
    found[base + 1] = _hash(one, two, three) % np.uint64(WEIGHTS)
    behind = starts[:-1] + 2 * lengths
    first, last = np.zeros(len(lengths), np.uint64) + np.uint64(1), np.zeros(len(lengths), np.uint64) + np.uint64(2)
    for size in range(3):
        inside = lengths > size
        first = np.where(inside, _hash(first, letters[np.minimum(words.begins + size, len(letters) - 1)].astype(np.uint64)), first)
        last = np.where(inside, _hash(last, letters[np.maximum(words.ends - 1 - size, 0)].astype(np.uint64)), last)
        found[behind + 2 * size] = first % np.uint64(WEIGHTS)
        found[behind + 2 * size + 1] = last % np.uint64(WEIGHTS)
    return found, starts


def _in_lexicon(model: Model, hashes: np.ndarray) -> np.ndarray:
    """For each word, the languages in which it is frequent, as 0 or 1."""
    if not len(model.lexicon):
        return np.zeros((len(hashes), len(model.languages)), np.float32)
    place = np.minimum(np.searchsorted(model.lexicon, hashes), len(model.lexicon) - 1)
    return model.lexicon_languages[place] * (model.lexicon[place] == hashes)[:, None]


def word_scores(model: Model, words: Words) -> np.ndarray:
    """The score of each word for each language by itself."""
    scores = np.zeros((len(words.begins), len(model.languages)), np.float32)
    parts = np.searchsorted(words.ends, np.arange(SCORED_LETTERS, len(words.letters), SCORED_LETTERS))
    for first, last in zip([0, *parts], [*parts, len(words.begins)]):
        if last > first:
            some = words._replace(begins=words.begins[first:last], ends=words.ends[first:last], text=words.text[first:last])
            found, starts = features(some)
            scores[first:last] = np.add.reduceat(model.weights[found], starts[:-1]) + _in_lexicon(model, word_hashes(some)) @ model.lexicon_weights
    return scores


def forward_backward(
    scores: np.ndarray, begins_text: np.ndarray, transitions: np.ndarray, start: np.ndarray, count_transitions: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's probabilities for each language, and how often each transition is expected in all if that is asked for."""
    n, k = scores.shape
    rows = -(-n // PIECE_WORDS)
    shape = (rows, PIECE_WORDS)
    factors = np.ones((rows * PIECE_WORDS, k))
    factors[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    factors = np.maximum(factors, 1e-30).reshape(*shape, k)
    fresh = np.ones(rows * PIECE_WORDS, bool)
    fresh[:n] = begins_text
    fresh = fresh.reshape(shape)
    go, begin = np.exp(transitions - transitions.max()), np.exp(start - start.max())

    # What a piece makes of whatever comes in, one row for each language before it.
    through = np.broadcast_to(np.eye(k), (rows, k, k))
    for t in range(PIECE_WORDS):
        onward = np.where(fresh[:, t, None, None], through.sum(axis=2, keepdims=True) * begin, through @ go)
        through = onward * factors[:, t, None, :]
        through = through / through.max(axis=(1, 2), keepdims=True)
    entering, leaving = np.full((rows, k), 1 / k), np.full((rows, k), 1 / k)
    for r in range(1, rows):
        vector = entering[r - 1] @ through[r - 1]
        entering[r] = vector / vector.sum()
        vector = through[rows - r] @ leaving[rows - r]
        leaving[rows - r - 1] = vector / vector.sum()

    before = np.empty((*shape, k))
    forward = np.empty((*shape, k))
    state = entering
    for t in range(PIECE_WORDS):
        before[:, t] = state
        state = np.where(fresh[:, t, None], begin, state @ go) * factors[:, t]
        state = state / state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    backward = np.empty((*shape, k))
    state = leaving
    for t in reversed(range(PIECE_WORDS)):
        backward[:, t] = state
        state = np.where(fresh[:, t, None], 1 / k, (factors[:, t] * state) @ go.T)
        state = state / state.sum(axis=1, keepdims=True)

    likely = (forward * backward).reshape(-1, k)[:n]
    likely /= likely.sum(axis=1, keepdims=True)
    if not count_transitions:
        return likely, None
    inside = ~fresh.reshape(-1)[:n]
    came, went = before.reshape(-1, k)[:n][inside], (factors * backward).reshape(-1, k)[:n][inside]
    total = np.einsum("ni,ij,nj->n", came, go, went)
    return likely, go * ((came / total[:, None]).T @ went)


def _lexicon(hashes: np.ndarray, labels: np.ndarray, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    frequent = []
    for language in range(n_languages):
        words, counts = np.unique(hashes[labels == language], return_counts=True)
        frequent.append(words[np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]])
    words = np.unique(np.concatenate(frequent))
    return words, np.stack([np.isin(words, own) for own in frequent], axis=1).astype(np.float32)


def train(texts: list[str], languages: list[str], seed: int = 5) -> Model:
    """A model from ``texts``, each in one of ``languages``; a driver-side fit, so the caller bounds the number and length of texts."""
    names = sorted(set(languages))
    k, draw = len(names), np.random.default_rng(seed)
    words = find_words(texts)
    labels = np.array([names.index(language) for language in languages], np.int64)[words.text]
    model = Model(names, np.zeros((WEIGHTS, k), np.float32), np.zeros(0, np.uint64), np.zeros((0, k), np.float32), np.zeros((k, k), np.float32), np.zeros((k, k)), np.zeros(k))
    if k < 2 or not len(labels):
        return model
    hashes = word_hashes(words)
    lexicon, members = _lexicon(hashes, labels, k)
    model = model._replace(lexicon=lexicon, lexicon_languages=members)
    of_language = [np.flatnonzero(labels == language) for language in range(k)]
    filled = [language for language in range(k) if len(of_language[language])]

    # Passages of successive words, each in a language drawn anew.
    n_words = TRAINING_TEXTS * TEXT_WORDS
    lengths = draw.geometric(1 / PASSAGE_WORDS, 2 * n_words // PASSAGE_WORDS + 100)
    chosen = []
    for length, language in zip(lengths, draw.choice(filled, len(lengths))):
        own = of_language[language]
        chosen.append(own[(draw.integers(len(own)) + np.arange(length)) % len(own)])
    chosen = np.resize(np.concatenate(chosen), n_words).reshape(TRAINING_TEXTS, TEXT_WORDS)

    begins_text = np.zeros((BATCH_TEXTS, TEXT_WORDS), bool)
    begins_text[:, 0] = True
    parameters = {"weights": model.weights, "lexicon_weights": model.lexicon_weights, "transitions": model.transitions, "start": model.start}
    seen = {name: np.full(value.shape, 1e-6) for name, value in parameters.items()}
    for _ in range(EPOCHS):
        for batch in draw.permutation(TRAINING_TEXTS).reshape(-1, BATCH_TEXTS):
            picked = chosen[batch].ravel()
            some = words._replace(begins=words.begins[picked], ends=words.ends[picked], text=words.text[picked])
            found, starts = features(some)
            known = _in_lexicon(model, hashes[picked])
            scores = np.add.reduceat(model.weights[found], starts[:-1]) + known @ model.lexicon_weights
            likely, expected = forward_backward(scores, begins_text.ravel(), model.transitions, model.start, True)
            truth = np.eye(k)[labels[picked]]
            error = truth - likely
            per_feature = np.repeat(error, np.diff(starts), axis=0)
            taken = truth.reshape(BATCH_TEXTS, TEXT_WORDS, k)
            gradients = {
                "weights": np.stack([np.bincount(found, per_feature[:, language], WEIGHTS) for language in range(k)], axis=1),
                "lexicon_weights": known.T @ error,
                "transitions": np.einsum("bti,btj->ij", taken[:, :-1], taken[:, 1:]) - expected,
                "start": error.reshape(taken.shape)[:, 0].sum(axis=0),
            }
            for name, gradient in gradients.items():
                # Steps get shorter for weights that were changed much, and weights decay a little.
                gradient = gradient / len(picked) - 1e-6 * parameters[name]
                seen[name] += gradient**2
                parameters[name] += (0.1 * gradient / np.sqrt(seen[name])).astype(parameters[name].dtype)
    return model


def _label(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    names = pa.array(model.languages, pa.string())
    for part in slices(batches, "text", SLICE_BYTES):
        n_texts = part.num_rows
        words = find_words(part.column("text").to_pylist())
        shares = np.zeros((n_texts, max(len(names), 1)))
        span_begins = np.zeros(0, np.int64)
        if len(names) and len(words.begins):
            fresh = np.concatenate(([True], np.diff(words.text) > 0))
            likely, _ = forward_backward(word_scores(model, words), fresh, model.transitions, model.start)
            firsts = np.flatnonzero(fresh)
            shares[words.text[firsts]] = np.add.reduceat(likely, firsts)
            label = likely.argmax(axis=1)
            span_begins = np.flatnonzero(fresh | np.concatenate(([True], np.diff(label) != 0)))
        total = shares.sum(axis=1)
        found = total > 0
        best = pa.array(shares.argmax(axis=1), mask=~found)
        span_ends = np.concatenate((span_begins[1:] - 1, [len(words.begins) - 1])) if len(span_begins) else span_begins
        of_text = words.text[span_begins]
        spans = pa.StructArray.from_arrays(
            [
                pa.array(words.begins[span_begins] - words.offsets[of_text], pa.int64()),
                pa.array(words.ends[span_ends] - words.offsets[of_text], pa.int64()),
                names.take(pa.array(label[span_begins])) if len(span_begins) else pa.array([], pa.string()),
            ],
            ["begin", "end", "lang"],
        )
        yield pa.RecordBatch.from_pydict(
            {
                "row": part.column("row"),
                "lang_pred": pc.fill_null(names.take(best), UNKNOWN) if len(names) else pa.array([UNKNOWN] * n_texts, pa.string()),
                "score": pa.array(np.where(found, shares.max(axis=1) / np.maximum(total, 1e-300), 0.0).clip(0, 1)),
                "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, np.arange(n_texts + 1)), pa.int32()), spans),
            }
        )


def training_sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, docs_each: int = TRAINING_DOCS, seed: int = 5) -> list[tuple[str, str]]:
    """About ``docs_each`` passages of ``TRAINING_CHARS`` characters for each language, from documents and places drawn by hash."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"))
    rows = rows.where("lang is not null and text is not null")
    numbers = dict(rows.groupBy("lang").count().collect())
    if not numbers:
        return []
    share = F.lit(0)
    for lang, number in numbers.items():
        share = F.when(F.col("lang") == lang, min(1.0, docs_each / number)).otherwise(share)
    begin = F.pmod(F.col("draw"), F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1).cast("int") + 1
    drawn = rows.where(F.pmod(F.xxhash64("draw"), F.lit(1_000_000)) < share * 1_000_000)
    return [tuple(row) for row in drawn.select(F.substring("text", begin, F.lit(TRAINING_CHARS)), "lang").limit(2 * docs_each * len(numbers)).collect()]


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model of the languages that occur in ``lang_col``; rows without text or language teach nothing."""
    sample = training_sample(labelled, id_col, text_col, lang_col)
    return train([text for text, _ in sample], [lang for _, lang in sample])


def label_languages(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language with the largest share of the words and
    ``score`` that share, both by the words' probabilities.  ``spans`` is an
    array<struct<begin, end, lang>> with the passages in one language, by
    characters from 0.

    A text that is null or has no letter is ``und`` with score 0 and no spans,
    and so is every text if the model knows no language.  Other columns pass
    through, but for those with the names of the new ones, which are replaced.
    Repeated rows are labelled alike; an empty table stays empty.
    """
    workspace.ship_package(docs.sparkSession)
    span = T.StructType().add("begin", "long").add("end", "long").add("lang", "string")
    kept = docs.drop("lang_pred", "score", "spans", text_col)
    rows = docs.select(F.struct(*(F.col(c) for c in kept.columns)).alias("row") if kept.columns else F.lit(0).alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("spans", T.ArrayType(span))
    found = rows.mapInArrow(lambda batches: _label(batches, model), schema)
    return found.select(*(["row.*"] if kept.columns else []), "lang_pred", "score", "spans")
