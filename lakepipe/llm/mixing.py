"""Mixing sources to target weights under a token budget.

The budget is passed down a tree of groups, for example domain, language and
source.  Each node shares what it gets among its children by weight.  A child
cannot take more than its tokens times ``max_epochs``; what it leaves goes to
its siblings by weight, and only what no sibling can take is left to the
parent's own siblings.  Each leaf then spends its share on whole seeded epochs
of its documents and a part of one more, taken in order; a document that no
longer fits is passed over for later ones that do.  If a leaf's documents are
too long to spend its share, the others get what it leaves, in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import workspace

#: Groups up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_LEAVES = 10_000
#: How often a leaf goes on behind a document that does not fit.  What it lacks is then less than such a document each time.
FILLS = 4
#: Leaves that lack more than this part of their share leave it to others.
MAX_UNSPENT = 0.02


def bytes_as_tokens(text: Column) -> Column:
    """An estimate of a text's tokens where none are counted: one for every four bytes."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)


def _weight(name: str, weights: Mapping[str, float]) -> Column:
    """Weight of a node at level ``name``: 1 unless listed."""
    if not weights:
        return F.lit(1.0)
    listed = F.create_map(*(F.lit(x) for pair in weights.items() for x in (str(pair[0]), float(pair[1]))))
    return F.coalesce(listed[F.coalesce(F.col(name).cast("string"), F.lit(""))], F.lit(1.0))


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, (left[n].eqNullSafe(right[f"of_{n}"]) for n in names), F.lit(True))


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """``leaves`` (the levels and ``capacity``) with ``granted``, the tokens that each gets."""
    granted = None
    for depth, name in enumerate(levels):
        above, here = list(levels[:depth]), list(levels[: depth + 1])
        nodes = leaves.groupBy(here).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(name, weights.get(name, {})))
        nodes = nodes.where("weight > 0 and capacity > 0")
        if granted is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            parents = granted.select(*(F.col(n).alias(f"of_{n}") for n in above), F.col("granted").alias("budget"))
            nodes = nodes.join(parents, _same(nodes, parents, above)).select(*nodes.columns, "budget")
        siblings = Window.partitionBy(above or [F.lit(0)])
        # Children fill up in this order; level is what each unit of weight gets if all before are full.
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), F.col(name))
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        nodes = nodes.withColumn("level", (F.col("budget") - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        nodes = nodes.withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
        shared = F.max(F.when(~F.col("full"), F.col("level"))).over(siblings)
        granted = nodes.select(*here, "capacity", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * shared).alias("granted"))
    return granted


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float,
    max_epochs: int = 4,
    tokens: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs``, once for each epoch in which a row is taken, with the column ``epoch`` (from 0).

    ``levels`` names the columns of the tree from the top; ``weights`` gives
    for a level the weights of its values, 1 where none is listed and under
    "" for null; a value of weight 0 is left out.  The budget is
    ``budget_share`` of all tokens.  No leaf exceeds its share; in its last epoch
    it takes the documents that fit, in seeded order.  Rows that share an id are
    taken together; a null or empty text has no tokens; a leaf without
    tokens is left out.  A column named ``epoch`` is replaced, others pass
    through.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    names = [f"level_{k}" for k in range(len(levels))]
    n_tokens = (bytes_as_tokens(F.col(text_col)) if tokens is None else tokens).cast("double")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.coalesce(n_tokens, F.lit(0.0)).alias("tokens"), *(F.col(c).alias(n) for c, n in zip(levels, names)))
    # Later steps need no texts.
    sizes = workspace.materialize(spark, rows.drop("row"), "sizes")
    supply = sizes.groupBy(names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    supply = workspace.materialize(spark, supply.withColumn("capacity", F.col("tokens") * max_epochs), "supply")
    total = supply.agg(F.sum("tokens"), F.count("*")).first()
    by_name = {n: weights.get(c, {}) for c, n in zip(levels, names)}
    budget = (total[0] or 0.0) * budget_share
    few = total[1] <= BROADCAST_LEAVES
    of_names = [f"of_{n}" for n in names]

    def renamed(table: DataFrame, *others: Column | str) -> DataFrame:
        return table.select(*(F.col(n).alias(f"of_{n}") for n in names), *others)

    def placed(docs: DataFrame, table: DataFrame) -> DataFrame:
        joined = docs.join(F.broadcast(table) if few else table, _same(docs, table, names))
        return joined.withColumn("place", F.xxhash64(F.lit(seed), "whole", "id"))

    def filled(leaves: DataFrame) -> DataFrame:
        """``leaves`` with one more stretch of places whose documents fit into ``rest``, and what then is left of that."""
        cell = F.least(F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.col("cells")), F.col("cells") - 1)
        partial = placed(sizes, leaves).where("rest > 0 and tokens <= rest and place > after").select(*of_names, "rest", cell.alias("cell"), "place", "tokens")
        so_far = Window.partitionBy(of_names).orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = partial.groupBy(*of_names, "rest", "cell").agg(F.sum("tokens").alias("in_cell")).withColumn("upto", F.sum("in_cell").over(so_far))
        sums = sums.where("upto - in_cell <= rest").groupBy(of_names).agg(F.max_by(F.struct("cell", (F.col("upto") - F.col("in_cell")).alias("before")), "cell").alias("last"))
        sums = sums.select(*(F.col(n).alias(f"of_{n}") for n in of_names), "last.*").withColumnRenamed("cell", "last_cell")
        inside = partial.join(F.broadcast(sums) if few else sums, _same(partial, sums, of_names) & (F.col("cell") == F.col("last_cell")))
        inside = inside.groupBy(*of_names, "rest", "before", "place").agg(F.sum("tokens").alias("tokens"))
        within = Window.partitionBy(of_names).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        inside = inside.withColumn("upto", F.col("before") + F.sum("tokens").over(within))
        # Without a place that fits, the rows of the cells before the last one are taken.
        fits = F.col("upto") <= F.col("rest")
        last = inside.groupBy(of_names).agg(
            F.coalesce(F.max(F.when(fits, F.col("place"))), F.min("place") - 1).alias("last_place"),
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.min("before")).alias("spent"),
        )
        last = last.select(*(F.col(n).alias(f"of_{n}") for n in of_names), "last_place", "spent")
        stretch = F.struct("after", F.col("last_place").alias("last"), F.col("rest").alias("most"))
        return leaves.join(last, _same(leaves, last, of_names), "left").select(
            *of_names, "granted", "whole", "cells",
            (F.col("rest") - F.coalesce("spent", F.lit(0.0))).alias("rest"),
            F.coalesce("last_place", "after").alias("after"),
            F.when(F.col("last_place").isNull(), F.col("stretches")).otherwise(F.array_append("stretches", stretch)).alias("stretches"),
        )

    def spending(capacities: DataFrame) -> DataFrame:
        """For each leaf its whole epochs, what it takes of one more, and what is left of its share."""
        shares = renamed(budgets(capacities, names, by_name, budget), "granted")
        leaves = supply.join(shares, _same(supply, shares, names))
        # A share that is full within rounding is whole epochs.
        whole = F.floor(F.col("granted") / F.col("tokens") + 1e-9)
        leaves = renamed(
            leaves,
            "granted",
            whole.alias("whole"),
            # About as many cells as rows in each, so that neither grows large.
            F.ceil(F.sqrt("rows")).alias("cells"),
            (F.col("granted") - whole * F.col("tokens")).alias("rest"),
            F.lit(-(2**63)).cast("long").alias("after"),
            F.array().cast("array<struct<after: bigint, last: bigint, most: double>>").alias("stretches"),
        )
        leaves = workspace.materialize(spark, leaves, "shares")
        for _ in range(FILLS):
            leaves = workspace.materialize(spark, filled(leaves), "filled_shares")
        return leaves

    ends = spending(supply)
    lacks = F.col("rest") > MAX_UNSPENT * F.col("granted")
    if not ends.where(lacks).isEmpty():
        limits = ends.select(*of_names, F.when(lacks, F.col("granted") - F.col("rest")).alias("limit"))
        limited = supply.join(limits, _same(supply, limits, names), "left")
        ends = spending(limited.select(*names, F.coalesce("limit", "capacity").alias("capacity")))

    again = F.exists("stretches", lambda s: (F.col("place") > s["after"]) & (F.col("place") <= s["last"]) & (F.col("tokens") <= s["most"]))
    taken = placed(rows, ends).withColumn("times", F.col("whole") + F.when(again, 1).otherwise(0)).where("times > 0")
    taken = taken.select("row", F.explode(F.sequence(F.lit(0), F.col("times").cast("int") - 1)).alias("epoch"))
    return taken.select(F.col("row").withField("epoch", F.col("epoch")).alias("row")).select("row.*")
