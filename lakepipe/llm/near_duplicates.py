"""Near duplicates: texts whose sets of word n-grams have a Jaccard similarity of at least a threshold.

MinHash signatures are cut into bands, and texts meet where a band's hash is
equal.  How many bands of how many rows is chosen so that a pair at the
threshold meets with the wanted recall.  Texts with equal n-gram sets are
handled as one with a count.  Instead of all pairs of a meeting, each text is
tied to one other, which yields groups that hold every pair that met.  A
group's full n-gram sets are then compared, in blocks of bounded size, and
every similar pair in it is counted, though no pair leaves its task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import workspace
from ..operators.graph import connected_components
from .text_batches import owners, slices, split_words, windows

#: Texts and n-grams that one block of a group holds about.
BLOCK_TEXTS = 512
BLOCK_NGRAMS = 2_000_000
FEATURES_AT_ONCE = 8192


def band_shape(threshold: float, recall: float, most_hashes: int = 160) -> tuple[int, int]:
    """(bands, rows): the most rows, so the fewest chance meetings, that reach ``recall`` at ``threshold`` within ``most_hashes``.

    Two sets of similarity s agree in a band of r rows with probability s^r,
    and in at least one of b bands with 1 - (1 - s^r)^b.
    """
    shapes = [(math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))), rows) for rows in range(1, most_hashes + 1)]
    return max((s for s in shapes if s[0] * s[1] <= most_hashes), key=lambda s: s[1])


def ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed distinct n-grams of lower-cased words in one array, and where each text's start.

    A text of fewer words than ``width`` has one n-gram, of all its words; one
    without words has none.
    """
    words = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    hashes = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)[words.codes]
    sizes = np.diff(words.starts)
    missing = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    hashes = np.insert(hashes, np.repeat(words.starts[1:], missing), np.uint64(0))
    starts = words.starts + np.concatenate(([0], np.cumsum(missing)))
    grams, places = windows(hashes, starts, width)
    owner = owners(starts)[places]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signatures(rows: DataFrame, width: int, bands: int, band_rows: int) -> DataFrame:
    """(id, mark, n_grams, set_a, set_b, bands): set_a and set_b name the n-gram set; texts without words are left out."""
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 2**63, bands * band_rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 2**63, bands * band_rows, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, starts = ngrams(part.column("text"), width)
            filled = np.flatnonzero(np.diff(starts))
            begins = starts[filled]
            keys = np.zeros((len(filled), bands), np.uint64)
            sets = []
            if len(filled):
                for k in range(bands * band_rows):
                    least = np.minimum.reduceat(grams * factors[k] + shifts[k], begins)
                    band = k // band_rows
                    keys[:, band] = (keys[:, band] ^ least ^ np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
                    keys[:, band] ^= keys[:, band] >> np.uint64(31)
                mixed = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                sets = [np.add.reduceat(grams, begins), np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), begins)]
            kept = part.select(["id", "mark"]).take(pa.array(filled))
            yield pa.RecordBatch.from_arrays(
                [
                    *kept.columns,
                    pa.array(np.diff(starts)[filled], pa.int64()),
                    *(pa.array(s.view(np.int64)) for s in sets or [np.zeros(0, np.uint64)] * 2),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * bands, pa.int32()), pa.array(keys.reshape(-1).view(np.int64))),
                ],
                ["id", "mark", "n_grams", "set_a", "set_b", "bands"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {id_type}, mark long, n_grams long, set_a long, set_b long, bands array<long>")


def _shared(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of n-grams that each two texts share."""
    found, feature, times = np.unique(grams, return_inverse=True, return_counts=True)
    owner = owners(starts)
    common = times[feature] > 1
    # Only n-grams of several texts matter; they are numbered anew and taken a part at a time.
    feature, owner = (np.cumsum(times > 1) - 1)[feature[common]], owner[common]
    order = np.argsort(feature, kind="stable")
    feature, owner = feature[order], owner[order]
    count = np.zeros((len(starts) - 1,) * 2, np.float32)
    for first in range(0, int((times > 1).sum()), FEATURES_AT_ONCE):
        a, b = np.searchsorted(feature, [first, first + FEATURES_AT_ONCE])
        has = np.zeros((len(starts) - 1, min(FEATURES_AT_ONCE, int(feature[b - 1]) - first + 1)), np.float32)
        has[owner[a:b], feature[a:b] - first] = 1
        count += has @ has.T
    return count


def _least_connected(similar: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each text the least node that it is connected with."""
    least = nodes.copy()
    while True:
        nearest = np.where(similar, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (nearest >= least).all():
            return least
        least = np.minimum(least, nearest)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, mark, class_id, class_size, links, kept) for every row of ``docs``.

    A class holds all rows connected by similar pairs, ``class_id`` is its
    least id, and ``links`` counts the other rows that are similar to this
    one.  The row with the least id is kept.  ``mark`` is a hash of the text
    that tells apart rows with equal ids.  Null and empty texts, and texts of
    white space, resemble nothing: each is a class of its own.  Rows that
    repeat an id and text count as copies, of which one is kept.  Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    bands, band_rows = band_shape(threshold, recall)
    signed = workspace.materialize(spark, _signatures(rows, width, bands, band_rows).withColumn("row", F.monotonically_increasing_id()), "signatures")

    same = ["set_a", "set_b"]
    sets = signed.groupBy(same).agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    firsts = signed.join(sets.select(F.col("node").alias("row"), "copies"), "row").withColumnRenamed("row", "node")
    firsts = workspace.materialize(spark, firsts, "ngram_sets")

    met = firsts.select("node", F.posexplode("bands").alias("band", "key"))
    hubs = met.groupBy("band", "key").agg(F.min("node").alias("u"), F.count("*").alias("n")).where("n > 1").drop("n")
    ties = met.join(hubs, ["band", "key"]).where("u <> node").select("u", F.col("node").alias("v")).distinct()
    groups = workspace.materialize(spark, connected_components(ties), "met_groups")

    members = firsts.drop("bands", *same).join(groups, "node")
    sizes = members.groupBy("component").agg(F.count("*").alias("texts"), F.sum("n_grams").alias("grams"))
    sizes = sizes.select("component", F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("grams") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    whole = members.withColumnsRenamed({"id": "of_id", "mark": "of_mark"}).join(rows, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("mark") == F.col("of_mark")))
    # Each text meets every block of its group once.
    dealt = whole.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "blocks", "node", "copies", "text")

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.unique(table.column("node").to_numpy(), return_index=True)[1]))
        nodes, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        grams, starts = ngrams(table.column("text").combine_chunks(), width)
        sizes, shared = np.diff(starts).astype(np.float64), _shared(grams, starts)
        # The small term keeps rounding from losing a pair at the threshold itself.
        similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
        np.fill_diagonal(similar, False)
        if table.column("low")[0] != table.column("high")[0]:
            similar &= block[:, None] != block[None, :]
        return pa.table(
            {"node": nodes, "links": (similar @ copies).astype(np.int64), "hub": _least_connected(similar, nodes), "blocks": table.column("blocks")}
        )

    compared = dealt.groupBy("component", "low", "high").applyInArrow(compare, "node long, links long, hub long, blocks int")
    compared = workspace.materialize(spark, compared, "compared")
    linked = compared.groupBy("node").agg(F.sum("links").alias("links"), F.min("hub").alias("hub"), F.max("blocks").alias("blocks"))
    spread = compared.where("blocks > 1 and hub <> node").select(F.col("hub").alias("u"), F.col("node").alias("v"))
    if not spread.isEmpty():
        linked = linked.join(connected_components(spread), "node", "left").withColumn("hub", F.coalesce("component", "hub")).drop("component")

    by_set = firsts.select(*same, "node", "copies").join(linked.drop("blocks"), "node", "left")
    by_set = by_set.select(*same, F.coalesce("hub", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    placed = workspace.materialize(spark, signed.select("row", "id", "mark", *same).join(by_set, same), "classes")
    classes = placed.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    classes = classes.join(
        placed.join(classes.select("class", "class_id"), "class").where(F.col("id").eqNullSafe(F.col("class_id"))).groupBy("class").agg(F.min("row").alias("first")), "class"
    )
    answer = placed.join(classes, "class").select("id", "mark", "class_id", "class_size", "links", (F.col("row") == F.col("first")).alias("kept"))
    wordless = rows.where(~F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        "id", "mark", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(0).cast("long").alias("links"), F.lit(True).alias("kept")
    )
    return answer.unionByName(wordless).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, and of rows that repeat an id and text; ``options`` as above."""
    kept = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("kept").select(F.col(id_col).alias("kept_id"), F.col("mark").alias("kept_mark"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("mark"))
    found = rows.join(kept.distinct(), F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("mark") == F.col("kept_mark")), "left_semi")
    return found.groupBy("id", "mark").agg(F.first("row").alias("row")).select("row.*")
