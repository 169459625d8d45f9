"""Arrow batches of texts, in slices of bounded size, and their words as integers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """The words of several texts: text i has words ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def split_words(texts: pa.Array) -> Words:
    """Words between the ASCII white space characters space, tab, LF, VT, FF and CR; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    values = lists.flatten()
    # White space at either end of a text leaves an empty string there.
    filled = pc.not_equal(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(filled)))[offsets - offsets[0]]
    coded = values.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary)


def owners(starts: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the words of each text."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[starts])


def windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` successive words within one text, and the place of each window's first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed = np.zeros(count, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    owner = owners(starts)
    inside = np.flatnonzero(owner[:count] == owner[width - 1 :])
    return mixed[inside], inside
