"""Line-first cleaning: bad lines go, and documents that lose too much of their text to that are rejected.

A line is bad if it is navigation (many of its words are separators), noise
(symbols on many of its words), shouting (mostly upper case), boilerplate
such as a short licence or cookie notice, or long without any sentence that ends.  Documents that are very short or mostly repeat themselves are rejected
whatever their lines are like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import workspace
from .text_batches import owners, slices, split_words, totals, windows

SYMBOLS = r"[#*$%&|<>]"
#: Between two things; a list item's bullet, which comes first, is none.
SEPARATORS = r"\S\s*[|»›•·]"
#: Whole words only; RE2's word boundary knows no letters but ASCII ones.
BOILERPLATE = (
    r"(?i)(^|[^\p{L}\p{N}_])(all rights reserved|licen[sc]ed under|copyright(s|ed)?|cookies?|privacy policy|terms of (use|services?)"
    r"|(enable|requires) javascript|sign up|subscribe(d|rs?)?|click here|share (this|on)|lorem ipsum)($|[^\p{L}\p{N}_])"
)
#: Notices are short; a longer line with such words is text about something.
NOTICE_WORDS = 20
#: A full stop or the like, maybe within quotes or brackets, before white space or the line's end.
SENTENCE_END = r"[.!?…。！？:;।॥؟۔؛።՝։၊။។]+[\"'”’»)\]]*(\s|$)|[。！？।॥。]"
MIN_WORDS = 50
#: Words that a line needs before its punctuation is judged; titles and list items are shorter.
SENTENCE_WORDS = 12
MAX_REPEATED = 0.5
MAX_LOST = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")


def _flags(found: pa.Array) -> np.ndarray:
    return found.to_numpy(zero_copy_only=False).astype(bool)


def _per_line(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def bad_lines(lines: pa.Array) -> np.ndarray:
    """Which of ``lines`` fail a rule; lines without words pass."""
    n_words = np.diff(split_words(lines).starts)
    letters = np.maximum(_per_line(lines, r"\p{L}"), 1)
    navigation = _per_line(lines, SEPARATORS) * 5 >= n_words
    noise = _per_line(lines, rf"{SYMBOLS}+") * 5 >= n_words
    shouting = (_per_line(lines, r"\p{Lu}") * 2 > letters) & (n_words >= 3)
    boilerplate = _flags(pc.match_substring_regex(lines, BOILERPLATE)) & (n_words <= NOTICE_WORDS)
    unfinished = ~_flags(pc.match_substring_regex(lines, SENTENCE_END)) & (n_words >= SENTENCE_WORDS)
    return (n_words > 0) & (navigation | noise | shouting | boilerplate | unfinished)


def _repeated_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which words lie in a window of three that occurs twice or more in their text."""
    grams, places = windows((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), starts, 3)
    owner = owners(starts)[places]
    order = np.lexsort((grams, owner))
    same = (grams[order][1:] == grams[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(grams), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    found = np.zeros(len(codes), bool)
    for k in range(3):
        found[places[twice] + k] = True
    return found


def _measures(texts: pa.Array, lines_too: bool) -> dict[str, pa.Array]:
    words = split_words(texts)
    n_words = np.diff(words.starts)
    characters = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    by_text = pc.split_pattern(texts, "\n")
    lines, starts = by_text.flatten(), by_text.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    line_words = np.diff(split_words(lines).starts)
    coded = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner, filled = owners(starts), line_words > 0
    distinct = np.unique(owner[filled] * (len(lines) + 1) + coded[filled]) // (len(lines) + 1)
    repeats = totals(filled, starts) - np.bincount(distinct, minlength=len(texts))
    bad = bad_lines(lines)
    found = {
        "n_words": n_words,
        "word_chars": totals(characters[words.codes], words.starts),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False),
        "n_dup_lines": repeats,
        "n_repeat_words": totals(_repeated_words(words.codes, words.starts), words.starts),
        "lost_words": totals(line_words * bad, starts),
    }
    columns = {name: pa.array(values, pa.int64()) for name, values in found.items()}
    if lines_too:
        kept = np.concatenate(([0], np.cumsum(~bad)))[starts]
        cleaned = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), lines.filter(pa.array(~bad))), "\n")
        columns["clean_text"] = cleaned
    return columns


def _measured(docs: DataFrame, kept_columns: list[str], with_text: bool) -> DataFrame:
    """``docs`` (with ``text``) measured and judged; of its columns only ``kept_columns`` stay."""
    workspace.ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in kept_columns} | _measures(part.column("text"), with_text))

    schema = T.StructType([docs.schema[c] for c in kept_columns] + [T.StructField(n, T.LongType()) for n in MEASURES])
    if with_text:
        schema = schema.add("clean_text", T.StringType())
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = docs.mapInArrow(measure, schema).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= MAX_LOST * F.col("n_words")))


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returned are the id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in windows of three that occur again in the text), lost_words
    (words in bad lines), base_failed (under 50 words, or over half of them
    repeated) and kept.  Words are runs without ASCII white space.  A null
    text is empty, and like every text without words it is rejected.
    Repeated rows and null ids are judged one by one, other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _measured(rows, ["id"], False).withColumnRenamed("id", id_col)


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``line_quality`` keeps, with bad lines taken out of their text and all columns as they were."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    kept = _measured(rows, ["row"], True).where("kept")
    return kept.select(F.col("row").withField(text_col, F.col("clean_text")).alias("row")).select("row.*")
