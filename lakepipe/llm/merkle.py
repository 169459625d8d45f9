"""A hash tree over a dataset, with a proof for every record.

Records are leaves, in the order of their ids within each group, such as a
language.  Every two neighbours have a parent, the hash of both, up to one root
for each group; the groups' roots, in order, have one root above them in the
same way.  Whoever knows the root can check any record with its proof: the
hashes beside its path.

Levels are built by windows over blocks of 1,024 neighbours.  On each level,
the node at a fixed distance before or behind is the sibling, masked by the
node's slot among its parent's children and by where the level ends, and rows of
first children hash the parents.  The blocks' top nodes then go through the same
step, so no window ever holds more than a block, however large a group is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import workspace
from ..operators.joins import join_small

LEVELS = 10
BLOCK = 1 << LEVELS
#: Nodes whose proofs, of a few kilobytes each, may be sent to every task.
BROADCAST_NODES = 20_000
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(values: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) of all values in order: ``-`` for null, else UTF-8 length, colon and value."""
    texts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string"))) for v in values]
    return F.sha2(F.concat(*texts), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of the siblings' hashes, from the lowest level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, their place within their ``group`` from 0, and ``n``, the group's size.

    Rows are sorted over all partitions and only the partitions' counts are
    summed, so a group may span any number of them.
    """
    in_order = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    placed = workspace.materialize(rows.sparkSession, in_order.withColumn("slot", F.monotonically_increasing_id()), "sorted_nodes")
    # The upper bits of a slot are the partition's number.
    placed = placed.withColumn("part", F.shiftright("slot", 33))
    starts = placed.groupBy("group", "part").agg(F.min("slot").alias("first"), F.count("*").alias("rows"))
    of_group = Window.partitionBy("group")
    before = F.sum("rows").over(of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select("group", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(of_group).alias("n"))
    return join_small(placed, starts, ["group", "part"]).withColumn("pos", F.col("slot") + F.col("shift")).drop("slot", "part", "shift")


def _climb_block(nodes: DataFrame) -> DataFrame:
    """``LEVELS`` levels above ``nodes``: their siblings on the way as ``proof``; ``node`` becomes the top where a block begins."""
    nodes = nodes.withColumn("block", F.shiftright("pos", LEVELS))
    block = Window.partitionBy("group", "block").orderBy("pos")
    for level in range(LEVELS):
        apart = 1 << level
        goes_on = F.col("n") > apart  # there are several nodes on this level
        is_node, is_first = F.col("pos") % apart == 0, F.col("pos") % (2 * apart) == 0
        nodes = nodes.withColumns({"behind": F.lead("node", apart).over(block), "before": F.lag("node", apart).over(block)})
        right = F.when(is_first, F.col("behind"))
        left = F.when(~is_first, F.col("before"))
        siblings = F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))
        parent = F.when(is_first, F.sha2(F.concat("node", F.coalesce(right, F.lit(""))), 256))
        nodes = nodes.withColumns({f"level{level}": F.when(goes_on & is_node, siblings), "node": F.when(goes_on, parent).otherwise(F.col("node"))})
    # A leaf's ancestor stands at the last node's row at or before it.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = F.array_compact(F.array(*(F.last(f"level{level}", ignorenulls=True).over(so_far) for level in range(LEVELS))))
    return nodes.withColumns({"proof": path, "top": F.first("node").over(so_far)}).drop("behind", "before", *(f"level{level}" for level in range(LEVELS)))


def _climb(nodes: DataFrame, most: int, above: Callable[[DataFrame], DataFrame] = lambda tops: tops) -> DataFrame:
    """``nodes`` with the whole ``proof`` and ``top``; ``above`` goes on from the groups' roots.  No group has over ``most`` nodes."""
    climbed = _climb_block(nodes)
    if most <= BLOCK:
        return above(climbed)
    tops = climbed.where(F.col("pos") % BLOCK == 0).select("group", F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"), "node")
    tops = _climb(workspace.materialize(nodes.sparkSession, tops, "block_tops"), math.ceil(most / BLOCK), above)
    kept = [c for c in tops.columns if c not in ("group", "pos", "n", "node", "block", "proof")]
    tops = workspace.materialize(nodes.sparkSession, tops.select("group", F.col("pos").alias("block"), F.col("proof").alias("higher"), *kept), "proofs_above")
    joined = join_small(climbed.drop(*kept), tops, ["group", "block"], max_rows=BROADCAST_NODES)
    return joined.withColumn("proof", F.concat("proof", "higher")).drop("higher")


def _most(nodes: DataFrame) -> int:
    return nodes.agg(F.max("n")).first()[0] or 0


def dataset_manifest(
    docs: DataFrame,
    id_col: str = "doc_id",
    group_col: str = "lang",
    columns: Sequence[str] = COLUMNS,
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """For every row of ``docs``: id, ``leaf``, ``subroot`` of its group, ``root``, and ``proof``.

    ``proof`` is an array<struct<left, right>> with the hash beside the path on
    each level, from the lowest up; a missing neighbour is empty.  ``received``
    names columns of ``docs`` that hold other values as they arrived somewhere
    else; ``folded_root`` is then what the record as received and the proof
    lead to, and ``verified`` whether that is the root.  Without it, both speak
    of the rows themselves.

    Null values count as such, and a null group comes first.  Rows with equal
    or null ids follow each other in the order of their hashes, so repeated rows
    are leaves of their own.  Other columns are ignored, and an empty table gives
    an empty result.
    """
    spark, received = docs.sparkSession, received or {}
    leaf = record_hash([F.col(c) for c in columns])
    arrived = record_hash([F.col(received.get(c, c)) for c in columns])
    same = F.lit(True)
    for sent, got in received.items():
        same = same & F.col(sent).eqNullSafe(F.col(got))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # null sorts first
    leaves = docs.select(F.col(id_col).alias("id"), group.alias("group"), leaf.alias("node"), F.when(~same, arrived).alias("arrived"))
    leaves = _numbered(workspace.materialize(spark, leaves, "leaves"), ["id", "node", "arrived"]).withColumn("leaf", F.col("node"))

    def above_groups(climbed: DataFrame) -> DataFrame:
        roots = climbed.where("pos = 0").select(F.lit("").alias("group"), F.col("group").alias("member"), "node")
        roots = _numbered(workspace.materialize(spark, roots, "group_roots"), ["member"])
        roots = _climb(roots, _most(roots)).select(F.col("member").alias("group"), F.col("top").alias("root"), F.col("proof").alias("higher"))
        joined = join_small(climbed, workspace.materialize(spark, roots, "group_proofs"), "group", max_rows=BROADCAST_NODES)
        return joined.withColumn("proof", F.concat("proof", "higher")).drop("higher")

    found = _climb(leaves, _most(leaves), above_groups)
    found = found.withColumn("folded_root", root_from(F.coalesce("arrived", "leaf"), F.col("proof")))
    return found.select(F.col("id").alias(id_col), "leaf", F.col("top").alias("subroot"), "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
