"""Token counts of whole texts, however long.

Texts up to ``long_chars`` characters are encoded at once.  Longer ones are
encoded in chunks that overlap.  Two neighbouring chunks are spliced at the
end of a word in their overlap that no token of either crosses and around
which both give the same tokens: from there on each chunk encodes as the
whole text would.  Where an overlap holds no such place, it is widened and the
later chunk encoded again, at worst back to the start of the earlier one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import workspace
from .encoding import Encoder, encoder
from .text_batches import slices

LONG_CHARS = 32_768
OVERLAP_CHARS = 512
#: Tokens on either side of a splice that both chunks must agree on.
AGREEING_TOKENS = 3
_WORD_END = re.compile(r"(?<=\S)(?=\s)")


class _Chunk:
    def __init__(self, coder: Encoder, text: str, first: int, last: int):
        self.first, self.last = first, last
        ids, spans = coder.encode_with_offsets(text[first:last])
        self.tokens = [(i, a + first, b + first) for i, (a, b) in zip(ids, spans)]
        self.starts = [a for _, a, _ in self.tokens]

    def around(self, place: int) -> tuple[int, list] | None:
        """Index of the first token from ``place`` on, and the tokens near it; None if one crosses it or too few are there."""
        k = bisect_left(self.starts, place)
        near = self.tokens[k - AGREEING_TOKENS : k + AGREEING_TOKENS] if k >= AGREEING_TOKENS else []
        if len(near) < 2 * AGREEING_TOKENS or max(b for _, _, b in near[:AGREEING_TOKENS]) > place:
            return None
        return k, near


def _splice(left: _Chunk, right: _Chunk, text: str) -> tuple[int, int] | None:
    """Index in each chunk of the first token after a common stable boundary, the one nearest the overlap's middle."""
    places = [m.start() for m in _WORD_END.finditer(text, right.first + 1, left.last - 1)]
    middle = (right.first + left.last) / 2
    for place in sorted(places, key=lambda p: abs(p - middle)):
        a, b = left.around(place), right.around(place)
        if a and b and a[1] == b[1]:
            return a[0], b[0]
    return None


def long_text_ids(coder: Encoder, text: str, chunk: int = LONG_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[list[int]]:
    """Ids of ``text`` in consecutive parts, with no more than two chunks in memory at a time."""
    left, begin = _Chunk(coder, text, 0, min(chunk, len(text))), 0
    while left.last < len(text):
        width = overlap
        while True:
            first = max(left.first, left.last - width)
            right = _Chunk(coder, text, first, min(len(text), left.last + chunk))
            if first == left.first:
                # The later chunk covers all of the earlier one and replaces it.
                cut = begin, begin
                break
            if (cut := _splice(left, right, text)) and cut[0] >= begin:
                break
            width *= 2
        yield [i for i, _, _ in left.tokens[begin : cut[0]]]
        left, begin = right, cut[1]
    yield [i for i, _, _ in left.tokens[begin:]]


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    limit: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_chars: int = LONG_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    A null text counts as empty: 0 bytes, 0 tokens.  Rows with equal or null
    ids are counted one by one; other columns are ignored; an empty table
    gives an empty result.  ``tokenizer`` is a vocabulary file readable on
    every worker, or its name in the folder that TOKENIZER_DIR names.
    """
    workspace.ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        coder = encoder(tokenizer)
        for part in slices(batches, "text"):
            texts = part.column("text")
            long = pc.greater(pc.utf8_length(texts), long_chars)
            n_tokens = coder.counts(pc.if_else(long, "", texts)).copy()
            for k in pc.indices_nonzero(long).to_pylist():
                n_tokens[k] = sum(map(len, long_text_ids(coder, texts[k].as_py(), long_chars, overlap)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
