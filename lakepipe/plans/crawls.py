"""Crawler jobs: discover schemas and partitions, register tables, track drift.

A crawl reads a zone's files (or their listing), derives the table's
columns and partitions with distributed aggregates, and updates the Spark
catalog.  Catalog entries of vanished data are marked, never dropped.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import workspace
from ..functions.json import is_blank
from ..operators import files as crawl
from ..operators.schema_inference import infer_json_columns
from ..schemas import LANDING_DATABASE, PRODUCTS_TABLE, TRUSTED_DATABASE
from ..sources import catalog as cat
from ..sources.tables import read_table

log = logging.getLogger(__name__)

#: Table property with the time and id of the last crawl whose columns were applied.
APPLIED_CRAWL = "lakepipe.applied_crawl"
CRAWL_SOURCE = "lakepipe.crawl_source"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_files")


def exclude_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data files of each crawl: markers and checksum files left out."""
    return crawl.data_files(_files(spark, tables_dir)).select("file_id", "crawl_id", "path")


def discover_parquet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trusted listing, the type partitions holding data files, with counts and bytes."""
    trusted = _files(spark, tables_dir).where(F.col("zone") == "trusted")
    return crawl.partitions_with_data(trusted, "trusted/products", "type")


def record_deprecations(spark: SparkSession, database: str, table: str, statuses: DataFrame) -> list[str]:
    """Mark the latest crawl's deprecated partitions in the table's properties.

    The table and its data stay; only a property lists the vanished values.
    """
    latest = statuses.agg(F.max("crawl_id")).first()[0]
    if latest is None:
        return []
    gone = sorted(
        r["type_value"] for r in statuses.where((F.col("crawl_id") == latest) & (F.col("status") == "deprecated")).collect()
    )
    if spark.catalog.tableExists(f"{database}.{table}"):
        cat.set_table_properties(spark, database, table, {"lakepipe.deprecated_partitions": ",".join(gone)})
    return gone


def deprecate_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each trusted listing, every partition seen so far as active or deprecated.

    The statuses are kept as a catalog table next to the products table
    (``products_partition_status``), and the latest listing's deprecated
    values are set as a property of the products table when it is
    registered.  No data or registration is removed.
    """
    statuses = crawl.partition_status(_files(spark, tables_dir), "trusted", "trusted/products", "type")
    path = f"{workspace.job_dir(spark, 'partition_status')}/trusted/products_partition_status"
    statuses.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    cat.publish_table(spark, TRUSTED_DATABASE, f"{PRODUCTS_TABLE}_partition_status", path,
                      [(f.name, f.dataType.simpleString()) for f in stored.schema.fields], fmt="parquet")
    record_deprecations(spark, TRUSTED_DATABASE, PRODUCTS_TABLE, stored)
    return stored


def file_inventory_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count and size profile per crawl, zone and partition."""
    return crawl.inventory(_files(spark, tables_dir))


def crawled_schemas(columns: DataFrame) -> DataFrame:
    """The crawls that changed a table's columns, with the columns as an array in order.

    Names are in lower case; of those that differ only by case the one with
    the lowest ordinal stays, then the first in text order.
    """
    table = ["database_name", "table_name", "crawled_at", "crawl_id"]
    kind = F.lower(F.regexp_replace("data_type", r"\s+", ""))
    column = F.struct("ordinal", "column_name", kind.alias("data_type"), "is_partition")
    unique = columns.groupBy(*table, F.lower("column_name").alias("name")).agg(F.min(column).alias("column"))
    listed = F.struct("column.ordinal", "name", "column.data_type", "column.is_partition")
    crawls = unique.groupBy(*table).agg(F.sort_array(F.collect_list(listed)).alias("listed"))
    crawls = crawls.withColumn("columns", F.transform("listed", lambda c: F.struct(c["name"].alias("name"), c["data_type"].alias("type"), c["is_partition"].alias("partitions"))))
    before = F.lag("columns").over(Window.partitionBy("database_name", "table_name").orderBy("crawled_at", "crawl_id"))
    return crawls.withColumn("before", before).where(~F.col("columns").eqNullSafe(F.col("before"))).select(*table, "columns")


def sync_schemas(spark: SparkSession, columns: DataFrame, source: str = "") -> list[tuple[str, str, str, str, str]]:
    """Apply every crawl's columns to the catalog, in crawl order; each table has a view ``reporting_<table>`` of all columns.

    The last applied crawl is a property of the table, so a crawl is applied
    once; crawls of another ``source`` than that of the last start anew.  After a change, views that select all columns are recreated, those that
    others select from first.  Returns (database, table, column, registered type,
    type in the files) of columns that the files cannot be read with.
    """
    problems = []
    changes = crawled_schemas(columns).orderBy("database_name", "table_name", "crawled_at", "crawl_id")
    applied: dict[tuple[str, str], str] = {}
    for crawl in changes.toLocalIterator():
        database, table = crawl["database_name"], crawl["table_name"]
        if (database, table) not in applied:
            known = spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{table}")
            properties = cat.table_properties(spark, database, table) if known else {}
            applied[database, table] = properties.get(APPLIED_CRAWL, "") if properties.get(CRAWL_SOURCE) == source else ""
        mark = f"{crawl['crawled_at'].isoformat(timespec='microseconds')} {crawl['crawl_id']:020d}"
        if mark <= applied[database, table]:
            continue
        changed = cat.set_columns(spark, database, table, [tuple(c) for c in crawl["columns"]])
        cat.set_table_properties(spark, database, table, {APPLIED_CRAWL: mark, CRAWL_SOURCE: source})
        applied[database, table] = mark
        views = cat.star_views(spark, database, table)
        if f"reporting_{table}" not in [name for name, _ in views]:
            views.insert(0, (f"reporting_{table}", f"SELECT * FROM {cat.qualified(database, table)}"))
            changed = True
        for name, text in views if changed else []:
            try:
                spark.sql(f"CREATE OR REPLACE VIEW {cat.qualified(database, name)} AS {text}")
            except AnalysisException as error:
                log.warning("view %s.%s stays as it is, since %s changed under it: %s", database, name, table, error.getCondition())
    for database, table in applied:
        for column, kind, in_files in cat.unreadable_columns(spark, database, table):
            log.warning("%s.%s: files of %s hold %s and cannot be read as %s", database, table, column, in_files, kind)
            problems.append((database, table, column, kind, in_files))
    return problems


def catalog_schema_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all crawls to the catalog; return the columns then registered for each table and its view."""
    crawled = read_table(spark, tables_dir, "catalog_columns")
    sync_schemas(spark, crawled, tables_dir)
    rows = []
    for database, table in crawled.select("database_name", "table_name").distinct().collect():
        for name in (table, f"reporting_{table}"):
            for column in spark.catalog.listColumns(f"{database}.{name}"):
                rows.append((database, name.lower(), column.name.lower(), cat.plain_type(column.dataType), column.isPartition and name == table))
    return spark.createDataFrame(rows, "database_name string, object_name string, column_name string, data_type string, is_partition boolean")


def schema_drift_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns added, removed or retyped between consecutive crawls of each table; the catalog gets the latest ones."""
    columns = read_table(spark, tables_dir, "catalog_columns")
    sync_schemas(spark, columns, tables_dir)
    return crawl.column_drift(columns)


def schema_history_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each registered column was first and last seen with each type."""
    return crawl.column_history(read_table(spark, tables_dir, "catalog_columns"))


def discover_json_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types inferred over every landing JSON line."""
    lines = read_table(spark, tables_dir, "landing_lines").select("value")
    cols = infer_json_columns(lines)
    return spark.createDataFrame(cols, "column_name string, data_type string")


def _ingest_date(file_path) -> F.Column:
    d = F.regexp_extract(file_path, r"(?:^|/)ingest_date=([^/]*)/", 1)
    return F.when(d != "", d)


def register_landing(spark: SparkSession, lines: DataFrame, landing_path: str) -> list[tuple[str, str]]:
    """Write landing lines as JSON-lines files by ingest date and register the table.

    The table's columns are inferred over every line (names keep their case)
    and ``ingest_date`` is its partition column; every date folder becomes a
    partition.
    """
    dated = lines.select(_ingest_date(F.col("file_path")).alias("ingest_date"), "value")
    dated.write.mode("overwrite").partitionBy("ingest_date").text(landing_path)
    columns = infer_json_columns(lines.select("value"))
    cat.ensure_database(spark, LANDING_DATABASE)
    body = ", ".join(f"{cat.quote_ident(n)} {t}" for n, t in columns)
    ddl = f"({body}, `ingest_date` string) USING json PARTITIONED BY (`ingest_date`) LOCATION {cat.sql_string(landing_path)}"
    cat.replace_table(spark, LANDING_DATABASE, PRODUCTS_TABLE, ddl, partitioned=True)
    return columns


def landing_catalog_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole landing crawl: infer, register, add partitions; files and lines per partition."""
    lines = read_table(spark, tables_dir, "landing_lines").select("file_path", "value")
    path = f"{workspace.job_dir(spark, 'landing_crawl')}/landing/products"
    register_landing(spark, lines, path)
    registered = [
        r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {cat.qualified(LANDING_DATABASE, PRODUCTS_TABLE)}").collect()
    ]
    stats = lines.select(_ingest_date(F.col("file_path")).alias("ingest_date"), "file_path", "value").groupBy(
        "ingest_date"
    ).agg(
        F.countDistinct("file_path").alias("files"),
        F.count(F.when(~is_blank(F.col("value")), 1)).alias("lines"),
    )
    return stats.where(F.col("ingest_date").isin(registered))

# ---------------------------------------------------------------- reference SQL (DuckDB)

EXCLUDE_FILES_SQL = """
SELECT file_id, crawl_id, path FROM lake_files
WHERE NOT (suffix(path, '_SUCCESS') OR suffix(path, 'crc'))
"""

DISCOVER_PARQUET_TABLE_SQL = """
WITH f AS (
  SELECT crawl_id, size_bytes, regexp_extract(path, '^trusted/products/type=([^/]*)/[^/]+$', 1) AS v
  FROM lake_files
  WHERE zone = 'trusted' AND NOT (suffix(path, '_SUCCESS') OR suffix(path, 'crc'))
    AND regexp_matches(path, '^trusted/products/type=([^/]*)/[^/]+$')
)
SELECT crawl_id, NULLIF(v, '__HIVE_DEFAULT_PARTITION__') AS type, count(*) AS data_files, sum(size_bytes) AS bytes
FROM f GROUP BY crawl_id, v
"""

FILE_INVENTORY_BY_PARTITION_SQL = """
WITH f AS (
  SELECT crawl_id, zone, size_bytes,
         NULLIF(regexp_extract(path, '(^|/)([^/]*=[^/]*)(/|$)', 2), '') AS partition
  FROM lake_files WHERE NOT (suffix(path, '_SUCCESS') OR suffix(path, 'crc'))
)
SELECT crawl_id, zone, partition, count(*) AS files, sum(size_bytes) AS total_bytes,
       min(size_bytes) AS min_bytes, max(size_bytes) AS max_bytes,
       count(*) FILTER (WHERE size_bytes < 1000000) AS small_files
FROM f GROUP BY ALL
"""

SCHEMA_HISTORY_DIFF_SQL = """
SELECT database_name, table_name, column_name, data_type, min(crawled_at) AS first_seen,
       max(crawled_at) AS last_seen, count(DISTINCT crawl_id) AS crawls
FROM catalog_columns GROUP BY ALL
"""

SCHEMA_DRIFT_UPDATE_SQL = """
WITH c AS (SELECT DISTINCT crawl_id, crawled_at, database_name, table_name, column_name, data_type FROM catalog_columns),
k AS (SELECT DISTINCT database_name, table_name, crawl_id, crawled_at FROM c),
p AS (SELECT *, lag(crawl_id) OVER (PARTITION BY database_name, table_name ORDER BY crawled_at, crawl_id) AS prev FROM k),
cur AS (SELECT p.crawl_id, p.prev, c.database_name, c.table_name, c.column_name, c.data_type
        FROM p JOIN c USING (crawl_id) WHERE p.prev IS NOT NULL),
old AS (SELECT p.crawl_id, c.database_name, c.table_name, c.column_name, c.data_type
        FROM p JOIN c ON c.crawl_id = p.prev WHERE p.prev IS NOT NULL)
SELECT coalesce(cur.crawl_id, old.crawl_id) AS crawl_id, coalesce(cur.database_name, old.database_name) AS database_name,
       coalesce(cur.table_name, old.table_name) AS table_name, coalesce(cur.column_name, old.column_name) AS column_name,
       CASE WHEN old.data_type IS NULL THEN 'added' WHEN cur.data_type IS NULL THEN 'removed' ELSE 'type_changed' END AS change,
       old.data_type AS old_type, cur.data_type AS new_type
FROM cur FULL OUTER JOIN old ON cur.crawl_id = old.crawl_id AND cur.column_name = old.column_name
WHERE cur.data_type IS DISTINCT FROM old.data_type
"""

DEPRECATE_MISSING_SQL = """
WITH t AS (SELECT * FROM lake_files WHERE zone = 'trusted'),
crawls AS (SELECT crawl_id, row_number() OVER (ORDER BY min(listed_at), crawl_id) AS n FROM t GROUP BY crawl_id),
seen AS (
  SELECT DISTINCT crawl_id, regexp_extract(path, '^trusted/products/type=([^/]*)/.+$', 1) AS v FROM t
  WHERE regexp_matches(path, '^trusted/products/type=([^/]*)/.+$') AND NOT (suffix(path, '_SUCCESS') OR suffix(path, 'crc'))
),
first AS (SELECT v, min(n) AS f FROM seen JOIN crawls USING (crawl_id) GROUP BY v)
SELECT c.crawl_id, first.v AS type_value,
       CASE WHEN EXISTS (SELECT 1 FROM seen s WHERE s.crawl_id = c.crawl_id AND s.v = first.v) THEN 'active' ELSE 'deprecated' END AS status
FROM crawls c JOIN first ON c.n >= first.f
"""

LANDING_PARTITIONS_SQL = """
SELECT NULLIF(regexp_extract(file_path, '(^|/)ingest_date=([^/]*)/', 2), '') AS ingest_date,
       count(DISTINCT file_path) AS files,
       count(*) FILTER (WHERE NOT regexp_matches(value, '^\\s*$')) AS lines
FROM landing_lines GROUP BY 1
"""
