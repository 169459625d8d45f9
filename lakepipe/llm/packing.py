"""Packing documents into training sequences of a fixed length, with few left-over places.

Every document is encoded, closed with an end token and cut into pieces no
longer than a sequence.  Pieces are dealt into partitions of bounded size and
each partition packs its own by best-fit decreasing.  Dual-feasible functions
give a lower bound on the sequences that a partition needs: a partition that
meets it is proven optimal and closed.  The others keep their full sequences,
pool the pieces of their unfilled ones with other such partitions, and pack
again; the new packing counts only if it needs fewer sequences.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import workspace
from .encoding import encoder
from .text_batches import slices
from .token_counts import long_text_ids

#: Longer texts are encoded in chunks, to bound the memory that one takes.
LONG_CHARS = 1 << 20
PIECES_PER_PARTITION = 20_000
MAX_ROUNDS = 4
_PIECES = "piece int, start long, length long, ids_crc32 long"
_PLACES = "sequence_id long, offset long, filled boolean, gap int"


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Least number of bins for ``lengths``, as the best of three families of dual-feasible functions.

    Such a function never maps lengths that fit one bin to a sum above one
    bin, so the bins needed are at least the sum of the mapped lengths.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    best = -(-int((counts * sizes).sum()) // capacity)
    # Lengths over capacity - k count as a full bin, those under k as nothing.
    number = np.concatenate((np.cumsum(counts[::-1])[::-1], [0]))
    amount = np.concatenate((np.cumsum((counts * sizes)[::-1])[::-1], [0]))
    k = np.arange(1, capacity // 2 + 1)
    large = number[capacity - k + 1]
    best = max(best, int((large + -(-(amount[k] - amount[capacity - k + 1]) // capacity)).max(initial=0)))
    # Rounded down to multiples of 1 / k, but for lengths that are a multiple of 1 / (k + 1).
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        share = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * share).sum()) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # rooms: bit r is set if some bin has r places left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - room
        if left := room - length:
            open_bins[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def _cut(docs: DataFrame, tokenizer: str, capacity: int, end_token: int) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        coder, end = encoder(tokenizer), np.array([end_token], np.uint32)
        for part in slices(batches, "text"):
            texts = part.column("text")
            long = pc.greater(pc.utf8_length(texts), LONG_CHARS).to_pylist()
            ids, starts = coder.ids(pc.if_else(pa.array(long, pa.bool_()), "", texts))
            rows: list[tuple[int, int, int, int, int]] = []
            for k in range(part.num_rows):
                runs = map(np.uint32, long_text_ids(coder, texts[k].as_py(), LONG_CHARS)) if long[k] else [ids[starts[k] : starts[k + 1]]]
                begin, rest = 0, np.zeros(0, np.uint32)
                for run in chain(runs, [end]):
                    rest = np.concatenate((rest, run))
                    while len(rest) > capacity:
                        rows.append((k, begin // capacity, begin, capacity, zlib.crc32(rest[:capacity].astype("<u4").tobytes())))
                        begin, rest = begin + capacity, rest[capacity:]
                rows.append((k, begin // capacity, begin, len(rest), zlib.crc32(rest.astype("<u4").tobytes())))
            row, piece, start, length, crc = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.mapInArrow(pieces, f"id {docs.schema['id'].dataType.simpleString()}, {_PIECES}")


def _packed(pool: DataFrame, capacity: int, number: int, per_partition: int) -> DataFrame:
    """Pack each partition of ``pool``; what it packed before stays if that needs no more sequences."""
    id_type = pool.schema["id"].dataType.simpleString()

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        made = int(bins.max()) + 1
        ids = (np.int64(number) << 58) | (np.int64(key[0].as_py()) << 24) | bins
        before = table.column("sequence_id").to_numpy()
        if number and len(np.unique(before)) <= made:
            ids, offsets = before, table.column("offset").to_numpy()
            bins = np.unique(before, return_inverse=True)[1]
            made = int(bins.max()) + 1
        filled = np.bincount(bins, lengths)[bins] == capacity
        gap = np.full(len(bins), made - lower_bound(lengths, capacity), np.int32)
        kept = table.select(["id", "piece", "start", "length", "ids_crc32"])
        for name, values in (("sequence_id", ids), ("offset", offsets), ("filled", filled), ("gap", gap)):
            kept = kept.append_column(name, pa.array(values))
        return kept.append_column("part", pa.array(np.full(len(bins), key[0].as_py(), np.int64)))

    rows = pool.count()
    parts = max(1, math.ceil(rows / per_partition))
    # In later rounds whole partitions meet, so that a pool's earlier sequences are all there to compare with.
    dealt = F.xxhash64("id", "piece", "start") if number == 0 else F.xxhash64("part", F.lit(number))
    pool = pool.withColumn("part", F.pmod(dealt, F.lit(parts)))
    return pool.groupBy("part").applyInArrow(pack, f"id {id_type}, {_PIECES}, {_PLACES}, part long")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_token: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit
    integers.  Pieces of a sequence follow each other from offset 0 without
    gaps.  Only documents longer than a sequence are cut.  A null or empty
    text is one piece that holds the end token.  Repeated rows and null ids
    are packed like any others, other columns are ignored, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    pool = workspace.materialize(spark, _cut(texts, tokenizer, capacity, end_token), "pieces")
    pool = pool.withColumns({"sequence_id": F.lit(-1).cast("long"), "offset": F.lit(0).cast("long")})
    closed, left = [], math.inf
    for number in range(max_rounds):
        packed = workspace.materialize(spark, _packed(pool, capacity, number, pieces_per_partition), "packed")
        unsure = (F.col("gap") > 0) & ~F.col("filled")
        gaps = packed.where(unsure).groupBy("part").agg(F.max("gap").alias("gap")).agg(F.count("*"), F.sum("gap")).first()
        # Alone, a partition has nobody to exchange with; without progress more rounds are of no use.
        if gaps[0] < 2 or gaps[1] >= left or number == max_rounds - 1:
            closed.append(packed)
            break
        left = gaps[1]
        closed.append(packed.where(~unsure))
        pool = packed.where(unsure).drop("filled", "gap")
    result = closed[0]
    for other in closed[1:]:
        result = result.unionByName(other)
    return result.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
