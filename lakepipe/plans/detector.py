"""Jobs over recorded detector answers (one row per entity-detection request)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.entities import analytics_entities, text_entities
from ..operators import entity_stats
from ..sources.tables import read_table


def _detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detector_output")


def analytics_records(detector: DataFrame, keep_request_id: bool = True, need_text: bool = False) -> DataFrame:
    """One analytics record per request: sku, name and confident, reshaped entities.

    With ``need_text``, requests without a text have no entities.
    """
    cols = (["request_id"] if keep_request_id else []) + [
        F.col("sku"),
        F.col("text").alias("name"),
        (text_entities(F.col("text"), F.col("entities")) if need_text else analytics_entities(F.col("entities"))).alias("entities"),
    ]
    return detector.select(*cols)


def attach_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with its confident entities as {Entity, Category}; [] when none."""
    return analytics_records(_detector(spark, tables_dir), need_text=True)


def entity_score_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities scoring strictly above 0.5, with their position in the original list."""
    d = _detector(spark, tables_dir).select("request_id", F.posexplode("entities").alias("position", "e"))
    return d.where(F.col("e.Score") > F.lit(0.5)).select(
        "request_id",
        F.col("position").cast("int"),
        F.col("e.Text").alias("text"),
        F.col("e.Type").alias("type"),
        F.col("e.Score").alias("score"),
    )


def entity_reshape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity renamed to the analytics shape, with its list position."""
    d = _detector(spark, tables_dir).select("request_id", F.posexplode("entities").alias("position", "e"))
    return d.select(
        "request_id",
        F.col("position").cast("int"),
        F.col("e.Text").alias("Entity"),
        F.col("e.Type").alias("Category"),
    )


def analytics_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics records flattened to one row per entity; entity-less records as one null row."""
    rec = analytics_records(_detector(spark, tables_dir))
    flat = rec.select("request_id", "sku", "name", F.posexplode_outer("entities").alias("position", "e"))
    return flat.select(
        "request_id",
        "sku",
        "name",
        F.col("position").cast("int"),
        F.col("e.Entity").alias("entity"),
        F.col("e.Category").alias("category"),
    )


def entity_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confident mentions and requests per run and category."""
    return entity_stats.category_counts(_detector(spark, tables_dir))


def top_entities_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most mentioned confident entity texts of each category."""
    return entity_stats.top_entities(_detector(spark, tables_dir), k=5)


def entity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct confident entities found together in at least two requests."""
    return entity_stats.cooccurrence(_detector(spark, tables_dir), min_requests=2)


def approx_heavy_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confident entities above 1% of all confident mentions."""
    return entity_stats.heavy_entities(_detector(spark, tables_dir), share=0.01)


def sku_entity_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index: per confident entity, its mentions, products and first sighting."""
    return entity_stats.entity_index(_detector(spark, tables_dir))


def detector_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed detector requests per run and error."""
    return entity_stats.error_report(_detector(spark, tables_dir))

# ---------------------------------------------------------------- reference SQL (DuckDB)

_ENTITIES_SQL = """
SELECT d.request_id, d.run_id, d.sku, d.responded_at, u.pos - 1 AS position,
       u.e."Text" AS text, u.e."Type" AS type, u.e."Score" AS score
FROM detector_output d,
     LATERAL (SELECT unnest(d.entities) AS e, generate_subscripts(d.entities, 1) AS pos) u
"""

ENTITY_SCORE_FILTER_SQL = f"""
SELECT request_id, CAST(position AS INTEGER) AS position, text, type, score
FROM ({_ENTITIES_SQL}) WHERE score > 0.5
"""

ENTITY_RESHAPE_SQL = f"""
SELECT request_id, CAST(position AS INTEGER) AS position, text AS "Entity", type AS "Category"
FROM ({_ENTITIES_SQL})
"""

ENTITY_CATEGORY_COUNTS_SQL = f"""
SELECT run_id, type AS category, count(*) AS mentions, count(DISTINCT request_id) AS requests
FROM ({_ENTITIES_SQL}) WHERE score > 0.5 GROUP BY run_id, type
"""

SKU_ENTITY_INDEX_SQL = f"""
SELECT type AS category, text AS entity, count(*) AS mentions, count(DISTINCT sku) AS skus,
       min(responded_at) AS first_seen
FROM ({_ENTITIES_SQL}) WHERE score > 0.5 GROUP BY type, text
"""

TOP_ENTITIES_BY_TYPE_SQL = f"""
WITH c AS (SELECT type AS category, text AS entity, count(*) AS mentions
           FROM ({_ENTITIES_SQL}) WHERE score > 0.5 GROUP BY type, text)
SELECT category, CAST(rank AS INTEGER) AS rank, entity, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY mentions DESC, entity) AS rank FROM c)
WHERE rank <= 5
"""

DETECTOR_ERROR_REPORT_SQL = """
SELECT run_id, error_code, count(*) AS requests, count(DISTINCT sku) AS skus,
       CAST(max(octet_length(encode(text))) AS INTEGER) AS max_text_bytes
FROM detector_output WHERE error_code IS NOT NULL GROUP BY run_id, error_code
"""

ENTITY_COOCCURRENCE_SQL = f"""
WITH e AS (SELECT DISTINCT request_id, type, text FROM ({_ENTITIES_SQL}) WHERE score > 0.5)
SELECT a.type AS type_a, a.text AS entity_a, b.type AS type_b, b.text AS entity_b, count(*) AS requests
FROM e a JOIN e b ON a.request_id = b.request_id
 AND (a.type < b.type OR (a.type = b.type AND a.text < b.text))
GROUP BY ALL HAVING count(*) >= 2
"""
