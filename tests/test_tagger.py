"""The lexicon tagger: training, tagging rules and held-out accuracy."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from lakepipe.operators import tagger
from lakepipe.plans import models
from lakepipe.sources.tables import read_table


class _Lexicon:
    def __init__(self, words):
        import ahocorasick

        self.a = ahocorasick.Automaton()
        for w, c in words:
            self.a.add_word(w, (w, c, 1.0))
        self.a.make_automaton()

    def __len__(self):
        return len(self.a)

    def iter(self, text):
        return self.a.iter(text)


def test_word_boundaries_and_longest_match():
    model = _Lexicon([("Gray", "OTHER"), ("Gray Wolf", "ORG"), ("55\"", "QUANTITY")])
    got = [(e["Text"], e["BeginOffset"]) for e in tagger.tag_text(model, 'Grayish Gray Wolf 55" x')]
    assert got == [("Gray Wolf", 8), ('55"', 18)]
    assert tagger.tag_text(model, None) == []


def test_held_out_accuracy(spark, data_root, scratch):
    detector = read_table(spark, f"{data_root}/sf0.01", "detector_output")
    train, heldout = models.split_requests(detector)
    path = f"{scratch}/lexicon"
    tagger.train_lexicon(train).write.parquet(path)
    m = models.evaluate(spark, heldout, path).first()
    # Single-word brands, colours and sizes recur, so most held-out entities are known words.
    assert m["truth"] > 0 and m["precision"] > 0.5 and m["recall"] > 0.3


def test_lexicon_size_is_checked(spark, scratch, monkeypatch):
    lex = spark.createDataFrame([("a", "T", 1, 1.0), ("b", "T", 1, 1.0)], "entity string, category string, support long, score double")
    path = f"{scratch}/lex"
    lex.write.parquet(path)
    assert tagger.lexicon_size(path) == 2
    monkeypatch.setattr(tagger, "MAX_LEXICON_ENTRIES", 1)
    rows = spark.createDataFrame([("a b",)], "name string")
    try:
        tagger.tag_frame(rows, "name", path)
    except ValueError as exc:
        assert "min_support" in str(exc)
    else:
        raise AssertionError("an oversized lexicon was accepted")


def test_a_large_lexicon_stays_small_in_memory(tmp_path):
    """Made-up product names, all different, as a lexicon of 50,000 entries."""
    entities = [f"Brand{n} Lamp {n * 7919 % 100_003}" for n in range(49_996)] + ["Gray", "Gray Wolf", '55"', "é_x"]
    table = pa.table({"entity": entities, "category": ["OTHER"] * 50_000, "score": [0.5] * 50_000})
    pq.write_table(table, tmp_path / "lexicon.parquet")
    lexicon = tagger._load(str(tmp_path / "lexicon.parquet"))
    assert len(lexicon) == 50_000 and lexicon.nbytes < 100 * len(lexicon)
    text = f'Grayish Gray Wolf-55" é_x é_xy {entities[1234]} {entities[5]}0'
    assert [(e["Text"], e["BeginOffset"]) for e in tagger.tag_text(lexicon, text)] == [(t, text.index(t, 8)) for t in ("Gray Wolf", '55"', "é_x", entities[1234])]
