"""The documents that match each of a set of texts best by their words.

Documents are reduced to the terms that occur in the searched texts.  Each task
puts slices of its documents into a prefix tree: a document's terms, most common
first, are its path, so documents with the same common terms share it.  Every
subtree knows the most often that each term occurs in one of its documents and
their least length factor, which together bound the score of any of them.  A
depth-first search goes into the most promising child first and leaves out
subtrees that cannot reach the best documents found so far, by this slice or the
task's earlier ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import workspace
from ..operators.joins import join_small
from .text_batches import Words, owners, slices, split_words

#: Texts are searched in blocks of about so many terms, since each task holds those of a block.
BLOCK_TERMS = 20_000
#: Documents times terms that one tree may have.
TREE_CELLS = 1 << 23
#: Subtrees of so few documents are not split further.
LEAF_DOCS = 32
#: Results are first cut to the best within so many groups of documents.
RESULT_GROUPS = 64

#: ASCII letters and digits stay, in lower case; other ASCII characters part terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


def split_terms(texts: pa.Array) -> Words:
    """The terms of ``texts``: runs of ASCII letters and digits and of any other characters beyond ASCII, with A-Z in lower case."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    plain = bytes(memoryview(data)[offsets[0] : offsets[-1]]).translate(_TERM_BYTES) if data and len(texts) else b""
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)), pa.py_buffer(plain)))


class Item(NamedTuple):
    """A searched text: the numbers of its terms, rising, with the weight of each times how often it occurs in the text."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def _scores(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of rows of term counts with these length factors; higher with each count and lower with the length factor."""
    return (1_000_000_000 * counts // (1000 * counts + 8 * lengths[:, None])) @ weights


class DocumentTree:
    """Documents by their paths of terms; terms are numbered from the most common on."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray, n_terms: int):
        n_docs = len(starts) - 1
        doc = owners(starts)
        has = np.zeros((n_docs, n_terms), bool)
        has[doc, terms] = True
        paths = [row.tobytes() for row in np.packbits(has, axis=1)]
        #: Documents in the order of their paths, so that each subtree is a range.
        self.docs = np.array(sorted(range(n_docs), key=paths.__getitem__), np.int64)
        place = np.empty(n_docs, np.int64)
        place[self.docs] = np.arange(n_docs)
        self.counts = np.zeros((n_docs, n_terms), np.int64)
        self.counts[place[doc], terms] = counts
        self.lengths = lengths[self.docs]
        self._split(self._shared(has[self.docs]))

    @staticmethod
    def _shared(has: np.ndarray) -> np.ndarray:
        """How many terms each path shares with the one before it."""
        shared = np.zeros(len(has), np.int64)
        for k in range(1, len(has)):
            differs = has[k] != has[k - 1]
            first = int(differs.argmax())
            shared[k] = np.count_nonzero(has[k, :first] if differs[first] else has[k])
        return shared

    def _split(self, shared: np.ndarray) -> None:
        """Find the subtrees; small neighbours below one node form one leaf."""
        self.ranges: list[tuple[int, int]] = [(0, len(shared))]
        self.children: list[list[int]] = []
        while len(self.children) < len(self.ranges):
            first, end = self.ranges[len(self.children)]
            below: list[int] = []
            if end - first > LEAF_DOCS:
                inner = shared[first + 1 : end]
                cuts = [*(np.flatnonzero(inner == inner.min()) + first + 1).tolist(), end]
                begin = first
                for k, cut in enumerate(cuts):
                    if k + 1 == len(cuts) or cuts[k + 1] - begin > LEAF_DOCS:
                        below.append(len(self.ranges))
                        self.ranges.append((begin, cut))
                        begin = cut
            self.children.append(below)
        self.most = np.zeros((len(self.ranges), self.counts.shape[1]), np.int64)
        self.shortest = np.zeros(len(self.ranges), np.int64)
        for node in reversed(range(len(self.ranges))):
            first, end = self.ranges[node]
            below = self.children[node]
            self.most[node] = self.most[below].max(axis=0) if below else self.counts[first:end].max(axis=0)
            self.shortest[node] = self.lengths[first:end].min()

    def search(self, item: Item, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and their scores, leaf by leaf; ``send`` the score from which on documents still matter."""
        bounds = _scores(self.most[:, item.terms], self.shortest, item.weights)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            if bounds[node] < least:
                continue
            if self.children[node]:
                open_nodes += sorted(self.children[node], key=bounds.__getitem__)
                continue
            first, end = self.ranges[node]
            scores = _scores(self.counts[first:end, item.terms], self.lengths[first:end], item.weights)
            good = np.flatnonzero(scores >= least)
            if len(good):
                least = max(least, (yield self.docs[first + good], scores[good]) or 0)


def _best(found: list[tuple[int, Any]], top: int) -> list[tuple[int, Any]]:
    """The ``top`` pairs of score and id by falling score, then rising id, null last."""
    return sorted(found, key=lambda pair: (-pair[0], pair[1] is None, 0 if pair[1] is None else pair[1]))[:top]


def _search_documents(batches: Iterator[pa.RecordBatch], items: Sequence[Item], n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """(item, id, score) of the best documents of all ``batches`` (id, length, terms, counts)."""
    best: dict[int, list[tuple[int, Any]]] = {item.number: [] for item in items}
    id_type = None
    for batch in batches:
        id_type = batch.schema.field("id").type
        step = max(1, TREE_CELLS // n_terms)
        for part in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
            lists, ids = part.column("terms"), part.column("id")
            starts = lists.offsets.to_numpy().astype(np.int64)
            terms, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
            tree = DocumentTree(starts - starts[0], terms, counts, part.column("length").to_numpy(), n_terms)
            for item in items:
                kept = best[item.number]
                leaves = tree.search(item, kept[-1][0] if len(kept) == top else 1)
                leaf = next(leaves, None)
                while leaf is not None:
                    kept = _best(kept + [(int(score), ids[int(doc)].as_py()) for doc, score in zip(*leaf)], top)
                    try:
                        leaf = leaves.send(kept[-1][0] if len(kept) == top else 1)
                    except StopIteration:
                        leaf = None
                best[item.number] = kept
    rows = [(number, *pair) for number, pairs in best.items() for pair in pairs]
    if rows:
        numbers, scores, ids = zip(*rows)
        yield pa.RecordBatch.from_pydict({"item": pa.array(numbers, pa.int64()), "id": pa.array(ids, id_type), "score": pa.array(scores, pa.int64())})


def _term_counts(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """(id, n, terms, counts): all terms of each text, and how often those of ``vocabulary`` occur."""
    for part in (p for batch in batches for p in slices(iter([batch]), "text")):
        words = split_terms(part.column("text"))
        known = pc.fill_null(pc.index_in(words.vocabulary, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        term = known[words.codes] if len(words.codes) else np.zeros(0, np.int64)
        places = owners(words.starts)[term >= 0] * len(vocabulary) + term[term >= 0]
        places, counts = np.unique(places, return_counts=True)
        ends = np.searchsorted(places, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
        yield pa.RecordBatch.from_pydict(
            {
                "id": part.column("id"),
                "n": pa.array(np.diff(words.starts), pa.int64()),
                "terms": pa.ListArray.from_arrays(pa.array(ends), pa.array(places % len(vocabulary), pa.int32())),
                "counts": pa.ListArray.from_arrays(pa.array(ends), pa.array(counts, pa.int32())),
            }
        )


def _search_block(docs: DataFrame, texts: list[tuple[int, str]], top: int) -> DataFrame:
    """(item, id, score) of the ``top`` documents of each task for numbered ``texts``."""
    spark = docs.sparkSession
    words = split_terms(pa.array([text for _, text in texts], pa.string()))
    vocabulary = words.vocabulary.cast(pa.string())
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([docs.schema["id"]]).add("n", "long").add("terms", numbers).add("counts", numbers)
    vectors = workspace.materialize(spark, docs.mapInArrow(lambda batches: _term_counts(batches, vocabulary), schema), "term_counts")

    n_docs, n_all = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, in_docs in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = in_docs
    order = np.argsort(-frequency, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(f) + 1))) for f in frequency], np.int64)
    items = []
    for k, (number, _) in enumerate(texts):
        terms, repeats = np.unique(words.codes[words.starts[k] : words.starts[k + 1]], return_counts=True)
        items.append(Item(number, rank[terms], weight[terms] * repeats))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranked() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column("terms")
                terms = pa.ListArray.from_arrays(lists.offsets, pa.array(rank[lists.values.to_numpy(zero_copy_only=False)]))
                yield batch.set_column(batch.schema.get_field_index("terms"), "terms", terms)

        return _search_documents(ranked(), items, len(rank), top)

    length = F.expr(f"25L + (75L * n * {n_docs}L) div {max(n_all, 1)}L")
    vectors = vectors.where(F.size("terms") > 0).select("id", length.alias("length"), "terms", "counts")
    return vectors.mapInArrow(search, T.StructType([T.StructField("item", T.LongType()), docs.schema["id"], T.StructField("score", T.LongType())]))


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 10,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """(item id, rank, document id, score) of the ``top`` documents for each row of ``items``.

    A term that few of the documents have weighs more, and each further time it
    occurs in a document counts less, the sooner so the shorter the document is.
    Only scores above 0 count; equal ones are ordered by rising id, null last.

    Null and empty texts have no terms and are never found or answered.
    Repeated documents are found one by one.  Items that repeat both id and text
    are answered once, and those that repeat only the id each.  Other columns
    are ignored; if either table is empty, so is the result.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    texts = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    texts = workspace.materialize(spark, texts.withColumn("item", F.monotonically_increasing_id()), "searched_texts")
    # A term has a character, and the one after it parts it from the next.
    size = texts.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_terms / 4))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        of_block = texts.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        if of_block:
            part = _search_block(rows, [tuple(row) for row in of_block], top)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = rows.where("false").select(F.lit(0).cast("long").alias("item"), "id", F.lit(0).cast("long").alias("score"))

    by_score = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    found = found.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(RESULT_GROUPS)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", "share").orderBy(*by_score))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*by_score))).where(F.col("rank") <= top)
    named = join_small(found, texts.select("item", "item_id"), "item")
    return named.select(F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")
