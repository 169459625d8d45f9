"""Aggregates over recorded detector answers.

Every aggregate here is a grouped aggregation with partial (map-side)
aggregation, so a hot entity or a hot sku is pre-combined inside each task
before the shuffle.  Rankings first aggregate, then rank within salted
sub-groups, so no category's whole entity list lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.entities import confident, entity_pairs


def confident_mentions(detector: DataFrame, *keep: str) -> DataFrame:
    """One row per confident entity mention: ``keep`` columns, category, entity."""
    return detector.select(*keep, F.explode(confident(F.col("entities"))).alias("e")).select(
        *keep, F.col("e.Type").alias("category"), F.col("e.Text").alias("entity")
    )


def category_counts(detector: DataFrame) -> DataFrame:
    """Confident mentions and requests per run and category."""
    m = confident_mentions(detector, "run_id", "request_id")
    return m.groupBy("run_id", "category").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("request_id").alias("requests")
    )


def top_entities(detector: DataFrame, k: int = 5, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` most mentioned entity texts per category; ties by text.

    Exact: the top ``k`` of a category is among the union of the top ``k`` of
    each of its hash buckets, so ranking runs first per (category, bucket)
    and then over at most ``k * salt_buckets`` rows per category.
    """
    counts = confident_mentions(detector).groupBy("category", "entity").agg(F.count(F.lit(1)).alias("mentions"))
    order = [F.col("mentions").desc(), F.col("entity").asc_nulls_first()]
    bucket = F.pmod(F.xxhash64("entity"), F.lit(salt_buckets))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("category", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int"), "entity", "mentions"
    )


def cooccurrence(detector: DataFrame, min_requests: int = 2) -> DataFrame:
    """Pairs of distinct confident entities found together in ``min_requests`` or more requests."""
    pairs = detector.select("request_id", F.explode(entity_pairs(confident(F.col("entities")))).alias("p"))
    counted = pairs.groupBy("p").agg(F.count(F.lit(1)).alias("requests"))
    return counted.where(F.col("requests") >= min_requests).select(
        F.col("p.a.t").alias("type_a"),
        F.col("p.a.x").alias("entity_a"),
        F.col("p.b.t").alias("type_b"),
        F.col("p.b.x").alias("entity_b"),
        "requests",
    )


def heavy_entities(detector: DataFrame, share: float = 0.01) -> DataFrame:
    """Entities holding more than ``share`` of all confident mentions.

    Counts are exact (a grouped count with partial aggregation), written once
    to the shared folder; the total is one number brought to the driver.
    """
    from .. import workspace

    counts = confident_mentions(detector).groupBy("category", "entity").agg(F.count(F.lit(1)).alias("n"))
    # The counts feed both the total and the filter: compute them once.
    counts = workspace.materialize(detector.sparkSession, counts, "entity_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > F.lit(share * total)).select(
        "category", "entity", F.col("n").cast("double").alias("est_mentions")
    )


def entity_index(detector: DataFrame) -> DataFrame:
    """Per (category, entity): mentions, distinct skus and the first response time."""
    m = confident_mentions(detector, "sku", "responded_at")
    return m.groupBy("category", "entity").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("sku").alias("skus"),
        F.min("responded_at").alias("first_seen"),
    )


def error_report(detector: DataFrame) -> DataFrame:
    """Failed requests per run and error: count, distinct skus, largest text in bytes."""
    failed = detector.where(F.col("error_code").isNotNull())
    return failed.groupBy("run_id", "error_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("sku").alias("skus"),
        F.max(F.octet_length("text")).cast("int").alias("max_text_bytes"),
    )
