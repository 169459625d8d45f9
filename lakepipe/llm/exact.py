"""Exact duplicates: which rows have the same text, and which of them stays.

Texts are combined three times, each time by comparing the texts themselves
and not only their digests: within a task before anything moves, then within
the salts of a digest, then between the salts.  Only digests that hold more
than a thousandth of all rows are salted, fewer than a thousand of them, so
other texts move once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import workspace

SALTS = 16
HEAVY_SHARE = 1000


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
    digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256),
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of the rows with equal normalised text the largest id stays.  A null
    text is an empty one.  Rows that repeat both id and text cannot be told
    apart and share one answer, though each counts in ``group_size``.  A row
    without id stays only if no row with its text has one.  Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = normalise(F.coalesce(text_col, F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("digest", digest(F.col("text")))
    least = docs.count() / HEAVY_SHARE
    heavy = rows.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") > least).select("digest", F.lit(True).alias("heavy"))
    # Fewer than HEAVY_SHARE digests can each hold more than that share of the rows.
    salted = rows.join(F.broadcast(heavy), "digest", "left").withColumn(
        "salt", F.when(F.col("heavy"), F.spark_partition_id() % SALTS).otherwise(-1)
    )
    within = salted.groupBy("digest", "salt", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    # Only winners of salts still need their text.
    winners = workspace.materialize(spark, within.withColumn("text", F.when(F.col("salt") >= 0, F.col("text"))), "salt_winners")
    between = winners.where("salt >= 0").groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    columns = ["digest", "keep_id", "group_size"]
    groups = winners.where("salt < 0").select(columns).unionByName(between.select(columns))

    shared = groups.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    if shared.isEmpty():
        found = rows.select("id", "digest", F.sha2("text", 256).alias("text_sha256")).join(groups, "digest")
    else:
        # A digest of several texts cannot name a group: there, the text does.
        told = rows.join(shared, "digest", "left_anti").join(groups, "digest")
        doubtful = rows.join(shared, "digest", "left_semi")
        by_text = doubtful.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        found = told.unionByName(doubtful.join(by_text, "text")).withColumn("text_sha256", F.sha2("text", 256))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
