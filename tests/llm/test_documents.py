"""Document operators against plain Python, on small texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakepipe.llm.encoding import Encoder
from lakepipe.llm.exact import exact_duplicates
from lakepipe.llm.line_chunks import remove_repeated_chunks
from lakepipe.llm.mixing import mix_sources
from lakepipe.llm.near_duplicates import band_shape, drop_near_duplicates, near_duplicates
from lakepipe.llm.packing import best_fit_decreasing, lower_bound, pack_documents
from lakepipe.llm.quality import bad_lines, clean_documents, line_quality
from lakepipe.llm.token_counts import long_text_ids, token_counts

SCHEMA = "doc_id long, text string, source string, id string, digest long, n_words long"
TOKENIZER = "word_bpe_49k.json"


def prose(seed: int, n: int) -> str:
    """Made-up words, for the test only."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioustrnl") for _ in range(draw.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a null id, repeated rows, empty and long texts, and columns named like the operators' own."""
    base = prose(1, 120)
    near = [base.replace(base.split()[k], "changed", 1) for k in (10, 60)]
    texts = [base, base, base, *near, None, "", " \n\t", "two words", prose(2, 60), prose(3, 9000), "é ß 漢字 Σ x"]
    rows = [(k, t, "a" if k % 3 else None, "x", 1, 2) for k, t in enumerate(texts)]
    rows += [rows[0], (None, base, "b", None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), F.length, lambda t: F.lit(1)])
def test_exact_duplicates_compare_texts(docs, digest):
    found = rows_of(exact_duplicates(docs, digest=digest))
    given = [(r["doc_id"], r["text"] or "") for r in rows_of(docs)]
    expected = Counter()
    for doc_id, text in given:
        ids = [i for i, t in given if t == text and i is not None]
        keep = max(ids, default=None)
        expected[doc_id, keep, sum(t == text for _, t in given), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(tuple(r.values()) for r in found) == expected


def test_token_counts_and_long_texts(docs):
    coder = Encoder(TOKENIZER)
    found = Counter(tuple(r.values()) for r in rows_of(token_counts(docs, TOKENIZER, 100, long_chars=2000, overlap=40)))
    texts = [(r["doc_id"], r["text"] or "") for r in rows_of(docs)]
    assert found == Counter((i, len(t.encode()), len(coder.encode(t)), len(coder.encode(t)) > 100) for i, t in texts)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_spliced_chunks_encode_like_the_whole(name):
    coder = Encoder(name)
    for text in (prose(4, 700), "x" * 3000, ("don't  stop\n\n " + "é漢 " * 5 + "<|endoftext|> 12,345! ") * 40, "a" * 900 + " b" * 300):
        assert [i for part in long_text_ids(coder, text, 400, 20) for i in part] == coder.encode(text)


def test_words_encoded_together_equal_whole_texts():
    # Made-up strings, with separators and special tokens inside words and marks that combine.
    draw = random.Random(3)
    parts = [*"abZ~'s9.,<|>é漢\u0338Σςİ \n\t\x1c  ", "<|endoftext|>", "~~", " ~ ", "'re"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    coder = Encoder(TOKENIZER)
    ids, starts = coder.ids(pa.array(texts))
    whole = [coder.encode(text) for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == whole
    assert coder.counts(pa.array(texts)).tolist() == [len(w) for w in whole]


def test_packing_places_every_token_once(docs):
    coder = Encoder(TOKENIZER)
    pieces = rows_of(pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), TOKENIZER, 64, pieces_per_partition=40))
    for row in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        ids = np.array([*coder.encode(row.text or ""), 0], "<u4")
        own = sorted((p for p in pieces if p["doc_id"] == row.doc_id), key=lambda p: p["piece"])
        assert [p["start"] for p in own] == list(range(0, len(ids), 64))
        assert [p["length"] for p in own] == [len(ids[k : k + 64]) for k in range(0, len(ids), 64)]
        assert [p["ids_crc32"] for p in own] == [zlib.crc32(ids[k : k + 64].tobytes()) for k in range(0, len(ids), 64)]
    for sequence in {p["sequence_id"] for p in pieces}:
        place = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == place
            place += p["length"]
        assert place <= 64


def test_bound_never_exceeds_what_best_fit_needs():
    draw = np.random.default_rng(5)
    for capacity in (10, 64, 100):
        for _ in range(30):
            lengths = draw.integers(1, capacity + 1, draw.integers(1, 60))
            bins, offsets = best_fit_decreasing(lengths, capacity)
            assert np.bincount(bins, lengths).max() <= capacity
            assert lower_bound(lengths, capacity) <= bins.max() + 1
    # Three items over half of the space each need a bin of their own, which the mere sum does not show.
    assert lower_bound(np.array([51, 51, 51]), 100) == 3


def test_quality_measures(docs):
    def brute(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    spark = docs.sparkSession
    more = [(50, "a b c\na b c\n\nx|y & a b c"), (51, "\n".join(["Menu | Home | About | Contact"] * 30)), (52, prose(6, 80) + "\nLicensed under the Apache License.")]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    texts = Counter((r.doc_id, brute(r.text or "")) for r in table.collect())
    found = rows_of(line_quality(table))
    assert Counter((r["doc_id"], (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])) for r in found) == texts
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert {0, 3, 9, 52} <= kept and not kept & {5, 6, 7, 8, 51}
    cleaned = {r["doc_id"]: r["text"] for r in rows_of(clean_documents(table))}
    assert cleaned[52] == prose(6, 80)
    assert clean_documents(docs).columns == docs.columns


def test_notices_are_short_lines_with_whole_phrases(spark):
    # Made-up lines: a phrase inside other words, a paragraph that mentions cookies, and real notices.
    words = prose(7, 60)
    inside = f"aoneshare onealy {prose(8, 6)}"
    paragraph = f"The cookie recipe says {prose(9, 70)}"
    texts = [f"{words}\n{inside}", paragraph, f"{words}\nWe use cookies.\nCopyright 2020 by us.\nShare this!"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in clean_documents(table).collect()} == {0: texts[0], 1: paragraph, 2: words}


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(prose(k, 12) for k in range(20, 32))
    long_line = prose(40, 60)
    texts = ["\n".join([prose(50 + k, 9), passage, prose(70 + k, 9), long_line, prose(90 + k, 9)]) for k in range(6)]
    rows = [(k, t, 9) for k, t in enumerate(texts)] + [(10, None, 9), (11, "", 9), (12, prose(99, 5), 9)]
    found = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string, removed_chunks long")).collect()}
    assert found[0].text == texts[0] and found[10].text is None and found[11].text == "" and found[12].text == prose(99, 5)
    for k in range(1, 6):
        # What stands only here stays; the long line and the passage go.
        assert all(prose(n + k, 9) in found[k].text for n in (50, 70, 90))
        assert long_line not in found[k].text and found[k].removed_chunks > 1
        assert not any(line in found[k].text for line in passage.split("\n"))


def test_passages_of_few_lines_go_and_repeated_headings_stay(spark):
    heading = prose(1, 10)
    passage = f"{prose(2, 30)}\n\n{prose(3, 30)}"
    own = [prose(10 + k, 20) for k in range(8)]
    texts = [f"{heading}\n{own[k]}\n{passage}\n{own[k + 4]}" for k in range(4)]
    texts.append(passage)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_chunks(table).collect()}
    assert found[0] == texts[0] and found[4] == ""
    assert all(found[k] == f"{heading}\n{own[k]}\n{own[k + 4]}" for k in range(1, 4))


def test_passages_within_lines_go(spark):
    passage = " ".join(prose(k, 12) for k in range(5))
    own = [prose(10 + k, 20) for k in range(12)]
    common = prose(60, 9)
    texts = [f"{own[0]}\n{own[1]} {passage} {own[2]}\n{common} {own[3]}", f"{own[4]}  {passage}\n{own[5]} {common}", f"{own[6]}\n{passage} {own[7]}", f"{passage} {own[8]}\n", f"{own[9]} {common} {own[10]}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_chunks(table).collect()}
    assert found == {0: texts[0], 1: f"{own[4]}\n{own[5]} {common}", 2: f"{own[6]}\n{own[7]}", 3: f"{own[8]}\n", 4: texts[4]}


def test_documents_left_with_little_of_their_own_are_copies(spark):
    lines = [prose(k, 20) for k in range(10)]
    own = prose(30, 40)
    texts = ["\n".join(lines), "\n".join([*lines[:9], prose(40, 20)]), "\n".join([*lines[:5], own]), own[:30], None]
    table = spark.createDataFrame([(k, t, "en", "a", 0) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_lines(spark, table, "").collect()}
    assert found == {0: texts[0], 2: own, 3: own[:30], 4: None}


def test_own_text_stays_however_much_is_shared(spark):
    shared = [prose(k, 20) for k in range(30)]
    own, short = prose(50, 60), "\n".join(prose(60 + k, 4) for k in range(3))
    texts = ["\n".join(shared), "\n".join([*shared, own]), "\n".join([*shared, short]), f"{prose(70, 30)}\n{short}\n{prose(71, 30)}"]
    table = spark.createDataFrame([(k, t, "en", "a", 0) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_lines(spark, table, "").collect()}
    # Of the short lines, those taken out of the last document stay in the one before.
    assert {k: found[k] for k in range(3)} == {0: texts[0], 1: own, 2: short}
    assert len(found[3]) < len(texts[3])


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for seed in range(12):
        words = prose(200 + seed, draw.choice([3, 8, 40, 150])).split()
        for _ in range(draw.randint(1, 5)):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = f"new{len(texts)}"
    texts += [None, "", "  "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    links = {k: {j for j, s in enumerate(sets) if j != k and s and len(s & sets[k]) >= 0.8 * len(s | sets[k])} for k in range(len(sets))}
    classes = {}
    for k in links:
        seen, todo = {k}, [k]
        while todo:
            todo += (more := links[todo.pop()] - seen)
            seen |= more
        classes[k] = seen
    found = rows_of(near_duplicates(table))
    assert {(r["doc_id"], r["class_id"], r["class_size"], r["links"], r["kept"]) for r in found} == {
        (k, min(c), len(c), len(links[k]), k == min(c)) for k, c in classes.items()
    }


def test_near_duplicates_of_odd_rows(docs):
    kept = [r["doc_id"] for r in rows_of(drop_near_duplicates(docs))]
    assert sorted(k for k in kept if k is not None) == [0, 5, 6, 7, 8, 9, 10, 11]
    assert drop_near_duplicates(docs).columns == docs.columns


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.99999), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = band_shape(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall


def test_mixing_meets_weights_and_passes_shortages_to_siblings(spark):
    rows = [(k, "x" * 4 * (1 + k % 7), d, s) for k, (d, s) in enumerate([("big", "a")] * 900 + [("big", None)] * 20 + [("small", "a")] * 300 + [("off", "a")] * 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    total = sum(1 + k % 7 for k in range(len(rows)))
    mixed = rows_of(mix_sources(table, ["domain", "source"], {"domain": {"off": 0, "big": 2}}, 0.3, max_epochs=2))
    spent = Counter()
    for r in mixed:
        spent[r["domain"], r["source"]] += len(r["text"]) // 4
    scarce = sum(1 + k % 7 for k in range(900, 920))
    # The scarce leaf gives all it has twice, and its sibling takes the rest of their domain's share.
    assert spent["big", None] == 2 * scarce
    assert 0 <= 0.2 * total - spent["big", "a"] - 2 * scarce <= 7
    assert 0 <= 0.1 * total - spent["small", "a"] <= 7
    assert ("off", "a") not in spent
    assert mixed and {r["epoch"] for r in mixed} == {0, 1}


def test_long_documents_cost_no_source_its_share(spark):
    sizes = {"a": [1000] * 10 + [10] * 40, "b": [10] * 1040, "c": [500] * 5}
    texts = [("x" * 4 * n, s) for s in sizes for n in sizes[s]]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "doc_id long, text string, source string")
    spent = Counter()
    for r in mix_sources(table, ["source"], {}, 0.03).collect():
        spent[r.source] += len(r.text) // 4
    # No document of c fits into its third, so a and b have half of all each.
    half = 0.03 * sum(map(sum, sizes.values())) / 2
    assert set(spent) == {"a", "b"} and all(0 <= half - n < 10 for n in spent.values())


@pytest.mark.parametrize(
    "apply",
    [
        exact_duplicates,
        remove_repeated_chunks,
        near_duplicates,
        drop_near_duplicates,
        line_quality,
        clean_documents,
        lambda d: token_counts(d, TOKENIZER, 10),
        lambda d: pack_documents(d, TOKENIZER, 64),
        lambda d: mix_sources(d, ["source"], {}, 1.0),
    ],
)
def test_empty_tables_and_odd_rows(docs, apply):
    assert apply(docs.limit(0)).count() == 0
    assert apply(docs).count() > 0


def test_line_dedup_takes_time_in_proportion_to_length(spark):
    """A made-up text of 60,000 lines, twice: work that grows with its square would take minutes."""
    text = "\n".join(f"line number {k} of a long text that stands in two places" for k in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text), (3, text + "\nIts own last line is longer than that of others.")], "doc_id long, text string")
    begin = time.monotonic()
    left = {r["doc_id"]: r["text"] for r in remove_repeated_chunks(docs).collect()}
    assert left == {1: text, 2: "", 3: "Its own last line is longer than that of others."}
    assert time.monotonic() - begin < 60


def test_clean_lines_of_several_scripts_pass():
    """Made-up lines of twelve words or more, each with a finished sentence, and list items."""
    ends = ["।", "؟", "۔", "։", "።", "။", ".", "?”", "!)"]
    lines = ["• Buy milk and eggs", "· Salt", *(" ".join(["शब्द" if k % 2 else "كلمة"] * 13) + end for k, end in enumerate(ends))]
    bad = ["Home | News | Contact", "Home | About", " ".join(["word"] * 13), "• one · two · three"]
    assert bad_lines(pa.array(lines + bad)).tolist() == [False] * len(lines) + [True] * len(bad)
