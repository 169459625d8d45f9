"""A lexicon entity tagger trained on recorded detector answers.

Training is a pair of grouped aggregates: every confident (Text, Type)
mention is counted, and each text keeps its most frequent type with the
share of mentions that type holds as its score.  The lexicon is written as
Parquet and is the model.

Tagging loads the lexicon once per Python worker into flat arrays and looks up
each text's spans there, inside ``mapInPandas`` (Arrow batches, no per-row
Python calls from the JVM).  Matches must start and end
on word boundaries; overlapping matches keep the leftmost, then the longest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from ..functions.entities import confident

TAG = StructType(
    [
        StructField("Text", StringType()),
        StructField("Type", StringType()),
        StructField("Score", DoubleType()),
        StructField("BeginOffset", IntegerType()),
        StructField("EndOffset", IntegerType()),
    ]
)


def train_lexicon(detector: DataFrame, min_support: int = 1) -> DataFrame:
    """(entity, category, support, score): each confident text's most frequent type."""
    mentions = detector.select(F.explode(confident(F.col("entities"))).alias("e")).select(
        F.col("e.Text").alias("entity"), F.col("e.Type").alias("category")
    ).where(F.col("entity").isNotNull() & (F.length("entity") > 0) & F.col("category").isNotNull())
    pair = mentions.groupBy("entity", "category").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent type per text; ties go to the smaller type name.
    best = pair.groupBy("entity").agg(F.max("n").alias("n"), F.sum("n").alias("total"))
    ties = pair.groupBy("entity", "n").agg(F.min("category").alias("category"))
    top = best.join(ties, ["entity", "n"])
    return top.where(F.col("n") >= min_support).select(
        "entity",
        "category",
        F.col("total").alias("support"),
        (F.col("n") / F.col("total")).alias("score"),
    )


# Largest lexicon loaded into every worker; a larger one needs a higher min_support.
MAX_LEXICON_ENTRIES = 5_000_000

_MODELS: dict[str, Lexicon] = {}

#: A word, or any other character: what matches may start and end with.
_WORD = re.compile(r"\w+|\W")
_ENTRY, _GOES_ON = 1, 2


def lexicon_size(path: str) -> int:
    """Entries of a written lexicon, from the Parquet footers (no data is read)."""
    import pyarrow.dataset as ds

    return sum(f.metadata.num_rows for f in ds.dataset(path, format="parquet").get_fragments())


class Lexicon:
    """The lexicon at ``path`` in flat arrays, which take well under a hundred bytes an entry.

    Its texts are found by their hash.  A span of a text is extended word by
    word only while an entry may begin like it, and every hit is compared with
    the entry's text.
    """

    def __init__(self, path: str) -> None:
        import pyarrow.dataset as ds

        table = ds.dataset(path, format="parquet").to_table(columns=["entity", "category", "score"])
        hashes = np.empty(len(table), np.int64)
        self.mask = (1 << (8 * len(table)).bit_length()) - 1
        #: By the last bits of a span's hash: whether it may be an entry, and whether an entry may go on behind it.
        self.known = bytearray(self.mask + 1)
        at = 0
        for batch in table.select(["entity"]).to_batches(max_chunksize=1 << 14):
            for at, text in enumerate(batch.column(0).to_pylist(), at):
                hashes[at] = hash(text)
                self.known[hash(text) & self.mask] |= _ENTRY
                for word in _WORD.finditer(text):
                    if word.end() < len(text):
                        self.known[hash(text[: word.end()]) & self.mask] |= _GOES_ON
            at += 1
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        entity = table["entity"].cast("large_string").combine_chunks()
        _, starts, texts = entity.buffers()
        self.starts, self.texts = np.frombuffer(starts or b"", np.int64)[entity.offset :], memoryview(texts or b"").cast("B")
        category = table["category"].combine_chunks().dictionary_encode()
        self.categories, self.category = category.dictionary.to_pylist(), category.indices.to_numpy()
        self.score = table["score"].to_numpy()

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def nbytes(self) -> int:
        return len(self.known) + sum(a.nbytes for a in (self.order, self.hashes, self.starts, self.texts, self.category, self.score))

    def _entry(self, text: str) -> tuple[str, str, float] | None:
        wanted = hash(text)
        place = int(self.hashes.searchsorted(wanted))
        while place < len(self.hashes) and self.hashes[place] == wanted:
            row = self.order[place]
            if self.texts[self.starts[row] : self.starts[row + 1]] == text.encode("utf-8", "replace"):
                return text, self.categories[self.category[row]], float(self.score[row])
            place += 1
        return None

    def iter(self, text: str) -> Iterator[tuple[int, tuple[str, str, float]]]:
        """(last position, (entity, category, score)) of the longest entry at each word of ``text``, from left to right without overlaps."""
        known, mask = self.known, self.mask
        words, free = [m.span() for m in _WORD.finditer(text)], 0
        for first, (begin, _) in enumerate(words):
            if begin < free:
                continue
            ends = []
            for at in range(first, len(words)):
                end = words[at][1]
                state = known[hash(text[begin:end]) & mask]
                if state & _ENTRY:
                    ends.append(end)
                if not state & _GOES_ON:
                    break
            for end in reversed(ends):
                if entry := self._entry(text[begin:end]):
                    yield end - 1, entry
                    free = end
                    break


def _load(path: str) -> Lexicon:
    """The lexicon at ``path``, loaded once per worker process."""
    if path not in _MODELS:
        _MODELS[path] = Lexicon(path)
    return _MODELS[path]


def _is_word(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def tag_text(model, text: str | None) -> list[dict]:
    """Non-overlapping lexicon matches of ``text`` on word boundaries, left to right."""
    if not text or len(model) == 0:
        return []
    found = []
    for end, (entity, category, score) in model.iter(text):
        begin = end - len(entity) + 1
        if begin > 0 and _is_word(text[begin - 1]) and _is_word(entity[0]):
            continue
        if end + 1 < len(text) and _is_word(text[end + 1]) and _is_word(entity[-1]):
            continue
        found.append((begin, -(end + 1), entity, category, score))
    found.sort()
    out, last_end = [], 0
    for begin, neg_end, entity, category, score in found:
        if begin >= last_end:
            out.append({"Text": entity, "Type": category, "Score": score, "BeginOffset": begin, "EndOffset": -neg_end})
            last_end = -neg_end
    return out


def tag_frame(rows: DataFrame, text_col: str, model_path: str, out_col: str = "entities") -> DataFrame:
    """``rows`` with the tagger's entities of ``text_col`` (model loaded once per worker)."""
    from .. import workspace

    entries = lexicon_size(model_path)
    if entries > MAX_LEXICON_ENTRIES:
        raise ValueError(
            f"lexicon at {model_path} has {entries} entries (limit {MAX_LEXICON_ENTRIES}); train with a higher min_support"
        )
    workspace.ship_package(rows.sparkSession)
    out_schema = StructType(rows.schema.fields + [StructField(out_col, ArrayType(TAG))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _load(model_path)
        for pdf in batches:
            pdf[out_col] = [tag_text(model, t if isinstance(t, str) else None) for t in pdf[text_col]]
            yield pdf

    return rows.mapInPandas(run, out_schema)
