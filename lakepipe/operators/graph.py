"""Connected components and set-similarity links, as iterative DataFrame jobs.

Connected components use the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014): every round is a few grouped aggregates and joins over the edge
list, the number of rounds is logarithmic in practice, and no node's
neighbourhood is ever collected into one row.  Each round's edges are
written as Parquet to the session's shared checkpoint folder so the
lineage stays short and a lost executor only recomputes one round.

Near-duplicate detection links token sets with Jaccard similarity of at
least t exactly.  Two different sets that differ in d tokens must share at
least t d / (1 - t) of them, so at t = 0.9 sets under 18 tokens can only
link when one is the other plus one token: those pairs come from an
equi-join on one-token deletions, whose keys are whole token sets and never
form hot groups.  Only sets of 18 or more tokens go through prefix
filtering (Chaudhuri et al. 2006; Vernica et al., SIGMOD 2010): tokens are
ordered by ascending global frequency, and two sets can reach t only if
they share a token among the first ``|x| - ceil(t |x|) + 1`` of either.
Every candidate is verified exactly, so the result equals the all-pairs
definition.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 100


def _canonical(edges: DataFrame) -> DataFrame:
    e = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    return e.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Each node links its larger neighbours to the smallest node of its closed neighbourhood.
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("m"))
    m = m.select("u", F.least("u", "m").alias("m"))
    return both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = directed.groupBy("u").agg(F.min("v").alias("m"))
    linked = directed.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(m.select("u", F.col("m").alias("v")))


def _materialize(df: DataFrame) -> DataFrame:
    from .. import workspace

    return workspace.materialize(df.sparkSession, df, "components_round")


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node of an edge list ``(u, v)``; component = least node.

    Node ids may be any orderable type.  Only the count of changed edges per
    round reaches the driver.
    """
    current = _materialize(_canonical(edges))
    for _ in range(max_rounds):
        nxt = _materialize(_canonical(_small_star(_canonical(_large_star(current)))))
        changed = nxt.join(current, ["u", "v"], "left_anti").count() + current.join(nxt, ["u", "v"], "left_anti").count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # After convergence every edge is (component root, member) with root = least node.
    labels = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    roots = current.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return labels.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def _min_overlap(threshold: float, d: int) -> int:
    """Least shared tokens of two sets with Jaccard >= t that differ in ``d`` tokens.

    i / (i + d) >= t  <=>  i >= t d / (1 - t).
    """
    return math.ceil(threshold * d / (1.0 - threshold) - 1e-9)


def _prefix_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs sharing a token in their rare-first prefixes (exact prefix filter)."""
    ranks = sets.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    toks = sets.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    toks = toks.join(ranks, "token")
    ordered = toks.groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("_o"))
    # A prefix one token too long never loses a pair, so round the bound down.
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)).cast("int") + 1
    prefixed = ordered.select(
        "id", "n", F.explode(F.slice(F.col("_o"), 1, prefix_len)).alias("p")
    ).select("id", "n", F.col("p.token").alias("token"))
    a = prefixed.alias("a")
    b = prefixed.alias("b")
    return a.join(b, F.col("a.token") == F.col("b.token")).where(
        (F.col("a.id") < F.col("b.id"))
        & (F.col("b.n") >= F.col("a.n") * F.lit(threshold) - F.lit(1e-9))
        & (F.col("a.n") >= F.col("b.n") * F.lit(threshold) - F.lit(1e-9))
    ).select(F.col("a.id").alias("u"), F.col("b.id").alias("v")).distinct()


def _deletion_links(sets: DataFrame, smallest: int, largest: int) -> DataFrame:
    """Pairs where the larger set is the smaller plus one token, larger size in [smallest, largest].

    Each set of that size emits its one-token deletions as keys; a set whose
    own key equals one of them is its neighbour.  Keys are whole token sets,
    so join groups hold only sets that are equal after one deletion.
    """
    sep = "\u0001"
    keyed = sets.select("id", "tokens", F.size("tokens").alias("n"))
    big = keyed.where(F.col("n").between(smallest, largest)).select(
        F.col("id").alias("big_id"),
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.col("n")),
                lambda i: F.array_join(F.concat(F.slice("tokens", 1, i - 1), F.slice("tokens", i + 1, F.col("n"))), sep),
            )
        ).alias("key"),
    )
    small = keyed.where(F.col("n").between(smallest - 1, largest - 1)).select(
        F.col("id").alias("small_id"), F.array_join("tokens", sep).alias("key")
    )
    pairs = big.join(small, "key")
    return pairs.select(F.least("big_id", "small_id").alias("u"), F.greatest("big_id", "small_id").alias("v"))


def jaccard_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Edges ``(u, v)``, u < v, between ids whose token sets have Jaccard >= ``threshold``.

    ``sets`` has ``id`` and ``tokens`` (an array of distinct tokens).  Every
    edge is a similar pair, and the edges connect exactly the components of
    the full similarity graph; ids with equal sets are joined by a star
    through their least id instead of all their pairs.
    Two different sets at threshold t that differ in d tokens share at least
    ``t d / (1 - t)`` tokens, so:

    * equal sets are linked through their sorted token key (a star per key);
    * sets differing in one token, the larger holding at most
      ``min_overlap(2)`` tokens, are found by an equi-join on one-token
      deletions (no hot groups: keys are whole token sets);
    * every other pair has both sets at least ``min_overlap(2)`` long and is
      found by prefix filtering among those long sets only.
    """
    if threshold >= 1.0:
        raise ValueError("threshold must be below 1; equal sets are linked by their key")
    sorted_sets = sets.select("id", F.array_sort(F.array_distinct("tokens")).alias("tokens"))
    keyed = sorted_sets.withColumn("_k", F.array_join("tokens", "\u0001"))
    by_key = keyed.groupBy("_k").agg(F.min("id").alias("_rep"))
    # Members meet their representative by an equi-join; no group is collected into a row.
    members = keyed.select("_k", "id").join(by_key, "_k")
    equal = members.where(F.col("id") != F.col("_rep")).select(F.col("_rep").alias("u"), F.col("id").alias("v"))
    reps = by_key.select(F.col("_rep").alias("id")).join(sorted_sets, "id")
    one, two = _min_overlap(threshold, 1), _min_overlap(threshold, 2)
    near = _deletion_links(reps, max(one + 1, 1), two) if two >= max(one + 1, 1) else None
    long_sets = reps.where(F.size("tokens") >= max(two, 1))
    cand = _prefix_links(long_sets, threshold)
    if near is not None:
        cand = cand.unionByName(near).distinct()
    tok = reps.select("id", "tokens")
    withsets = cand.join(tok.withColumnRenamed("id", "u").withColumnRenamed("tokens", "tu"), "u").join(
        tok.withColumnRenamed("id", "v").withColumnRenamed("tokens", "tv"), "v"
    )
    inter = F.size(F.array_intersect("tu", "tv"))
    union = F.size("tu") + F.size("tv") - inter
    # Exact rational comparison: inter / union >= num / den.
    ratio = Fraction(str(threshold)).limit_denominator(1_000_000)
    keep = inter * F.lit(ratio.denominator) >= union * F.lit(ratio.numerator)
    return withsets.where(keep).select("u", "v").unionByName(equal)
