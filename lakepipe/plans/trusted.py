"""Jobs over the trusted products table and the declared-schema landing scan."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import workspace
from ..functions.json import parse_declared, record_to_json
from ..operators import profiles, transforms
from ..schemas import PRODUCTS_TABLE, TRUSTED_COLUMNS, TRUSTED_DATABASE, TRUSTED_SCHEMA
from ..sources import landing
from ..sources import catalog as cat
from ..sources.parquet import read_partitioned_parquet, write_partitioned_parquet
from ..sources.tables import read_table
from .etl import EtlSpec, build_trusted
from .sql import TRUSTED_ROWS_SQL, TYPED_LANDING_RECORDS_SQL

# The API's field list (``show=``) of the product feed, in request order.
FEED_FIELDS = [
    "sku", "productId", "name", "source", "type",
    "active", "lowPriceGuarantee", "activeUpdateDate", "regularPrice", "salePrice",
]


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines").select(*(cols or ("line_id", "value")))


def typed_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines read with the ten declared fields, one row per non-blank line."""
    return landing.typed_json_scan(_lines(spark, tables_dir), TRUSTED_SCHEMA, keep=("line_id",))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines parsed with the source schema, rebound by name to the trusted schema."""
    records = landing.source_records(_lines(spark, tables_dir))
    return transforms.conform_schema(records, TRUSTED_SCHEMA, keep=("line_id",))


def source_pushdown(spark: SparkSession, tables_dir: str, row_filter: str = "new", fields=None) -> DataFrame:
    """The feed's row filter (``new`` is true) and field list applied while scanning."""
    fields = fields or FEED_FIELDS
    records = landing.source_records(_lines(spark, tables_dir))
    return records.where(F.col(row_filter) == F.lit(True)).select("line_id", *fields)


def to_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed record serialised as one JSON line with all ten keys."""
    lines = landing.non_blank(_lines(spark, tables_dir))
    rec = parse_declared(F.col("value"), TRUSTED_SCHEMA)
    full = F.struct(*[rec[c].alias(c) for c in TRUSTED_COLUMNS])
    return lines.select("line_id", record_to_json(full).alias("json"))


def equality_filter(spark: SparkSession, tables_dir: str, column: str = "type", value="Device") -> DataFrame:
    """Trusted rows whose ``column`` equals ``value`` exactly."""
    rows = landing.trusted_rows(_lines(spark, tables_dir, "value"))
    return transforms.equality_filter(rows, column, value)


def key_text_projection(spark: SparkSession, tables_dir: str, key: str = "sku", text: str = "name") -> DataFrame:
    """The key and text of every trusted row, the input of enrichment."""
    rows = landing.trusted_rows(_lines(spark, tables_dir, "value"))
    return transforms.key_text_projection(rows, key, text)


def stringify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trusted row as header-named text cells, nulls kept."""
    rows = landing.trusted_rows(_lines(spark, tables_dir, "value"))
    return transforms.stringify_columns(rows)


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct skus and price range per type partition of the trusted table."""
    rows = landing.trusted_rows(_lines(spark, tables_dir, "value"))
    return profiles.partition_row_counts(rows, "type")


def source_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source spellings that differ only by case or surrounding blanks."""
    rows = landing.trusted_rows(_lines(spark, tables_dir, "value"))
    return profiles.source_value_audit(rows, "source")


def landing_exact_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated landing records collapsed into one row each, with their count."""
    rows = landing.typed_json_scan(_lines(spark, tables_dir, "value"), TRUSTED_SCHEMA, keep=())
    return profiles.exact_dedupe(rows)


def events_props_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with their JSON ``props`` parsed against the declared ``{k: bigint}``."""
    events = read_table(spark, tables_dir, "events")
    props = parse_declared(F.col("props"), StructType([StructField("k", LongType(), True)]))
    return events.select("event_id", "ts", "user_id", "event_type", "value", props["k"].alias("k"))


def catalog_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and register the trusted table, then read it by database and name."""
    build_trusted(spark, tables_dir, "catalog_scan")
    return catalog_table_scan_by_name(spark)


def catalog_table_scan_by_name(spark: SparkSession) -> DataFrame:
    return cat.catalog_table_scan(spark, TRUSTED_DATABASE, PRODUCTS_TABLE).select(*TRUSTED_COLUMNS)


def trusted_catalog_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the trusted table with its partitions; rows per partition as read by name."""
    table, _ = build_trusted(spark, tables_dir, "trusted_crawl")
    return table.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))


def partitioned_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write parsed rows as gzip Parquet by type; rows per partition as read back."""
    rows = landing.typed_json_scan(_lines(spark, tables_dir, "value"), TRUSTED_SCHEMA, keep=())
    path = f"{workspace.job_dir(spark, 'parquet_sink')}/trusted/products"
    write_partitioned_parquet(rows, path, ("type",))
    back = read_partitioned_parquet(spark, path, TRUSTED_SCHEMA)
    return back.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))


LINEITEM_SCHEMA_DDL = (
    "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
    "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, l_linestatus STRING, "
    "l_shipdate TIMESTAMP_NTZ"
)


def lineitem_partitioned_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ETL job on lineitem: conform to its declared schema, write by return flag."""
    schema = StructType.fromDDL(LINEITEM_SCHEMA_DDL)
    spec = EtlSpec(source_schema=schema, target_schema=schema, partition_cols=("l_returnflag",))
    rows = transforms.conform_schema(read_table(spark, tables_dir, "lineitem"), schema)
    path = f"{workspace.job_dir(spark, 'lineitem_etl')}/trusted/lineitem"
    write_partitioned_parquet(rows, path, spec.partition_cols, spec.compression)
    return read_partitioned_parquet(spark, path, schema)


def _files_per_partition(spark: SparkSession, path: str, partition_col: str, target_bytes: int) -> dict:
    """Bytes per partition folder, from a file listing (metadata only)."""
    sizes = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select(F.regexp_extract("path", rf"/{partition_col}=([^/]*)/[^/]*$", 1).alias("dir"), "length")
        .groupBy("dir")
        .agg(F.sum("length").alias("bytes"))
        .collect()
    )
    return {_unescape(r["dir"]): max(1, math.ceil(r["bytes"] / target_bytes)) for r in sizes}


def compact_partitions(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    partition_col: str = "type",
    target_bytes: int = 128 * 1024 * 1024,
) -> None:
    """Rewrite each partition of a registered table into fewer, larger files.

    The new files are written to a fresh folder first; only when the write
    has completed is each partition's catalog location switched to the new
    folder, so readers by name see the old files or the new ones, never both
    and never an empty partition.  Rows are hashed into as many files per
    partition as its size needs, which also splits a hot partition.
    """
    files = _files_per_partition(spark, path, partition_col, target_bytes)
    staged = f"{path.rstrip('/')}_compacted_{workspace.job_dir(spark, 'c').rsplit('-', 1)[-1]}"
    df = read_partitioned_parquet(spark, path, schema)
    # Every planned file is a task of its own: a partition's files are numbered from where the last one's end.
    firsts = dict(zip(files, accumulate(files.values(), initial=0)))
    plan = F.create_map(*[x for k, v in files.items() for x in (F.lit(k), F.struct(F.lit(firsts[k]).alias("first"), F.lit(v).alias("files")))])
    own = plan[F.coalesce(F.col(partition_col), F.lit("__HIVE_DEFAULT_PARTITION__"))]
    number = own["first"] + F.pmod(F.xxhash64(*df.columns), own["files"])
    out = df.repartitionById(sum(files.values()), number.cast("int")) if files else df
    write_partitioned_parquet(out, staged, (partition_col,))
    name = cat.qualified(database, table)
    sql_string = cat.sql_string

    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        spec = row[0]
        value = spec.split("=", 1)[1]
        new_loc = f"{staged}/{spec}"
        if not workspace.exists(spark, new_loc):
            continue
        spark.sql(
            f"ALTER TABLE {name} PARTITION ({partition_col} = {sql_string(_unescape(value))}) "
            f"SET LOCATION {sql_string(new_loc)}"
        )
    spark.catalog.refreshTable(f"{database}.{table}")


def _unescape(value: str) -> str:
    from urllib.parse import unquote

    return unquote(value)


def small_file_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trusted table, compact every type partition, read all rows back by name."""
    _, path = build_trusted(spark, tables_dir, "compaction")
    compact_partitions(spark, TRUSTED_DATABASE, PRODUCTS_TABLE, path, TRUSTED_SCHEMA, "type")
    return catalog_table_scan_by_name(spark)

# ---------------------------------------------------------------- reference SQL (DuckDB)

TYPED_JSON_SCAN_SQL = TYPED_LANDING_RECORDS_SQL

EQUALITY_FILTER_DEVICE_SQL = f"SELECT * FROM ({TRUSTED_ROWS_SQL}) WHERE type = 'Device'"

KEY_TEXT_PROJECTION_SQL = f"SELECT sku, name FROM ({TRUSTED_ROWS_SQL})"

PARTITION_ROW_COUNTS_SQL = f"""
SELECT type, count(*) AS rows, count(DISTINCT sku) AS skus,
       min(regularPrice) AS min_price, max(regularPrice) AS max_price
FROM ({TRUSTED_ROWS_SQL}) GROUP BY type
"""

SOURCE_VALUE_AUDIT_SQL = f"""
WITH v AS (SELECT source, lower(trim(source, ' ')) AS normalized, count(*) AS rows
           FROM ({TRUSTED_ROWS_SQL}) GROUP BY source)
SELECT source, normalized, rows, count(*) OVER (PARTITION BY normalized) AS variants FROM v
"""

LANDING_EXACT_DEDUPE_SQL = f"""
SELECT sku, productId, name, source, type, active, lowPriceGuarantee, activeUpdateDate,
       regularPrice, salePrice, count(*) AS n
FROM ({TYPED_LANDING_RECORDS_SQL}) GROUP BY ALL
"""

EVENTS_PROPS_CONFORM_SQL = """
SELECT event_id, ts, user_id, event_type, value,
  CASE WHEN json_type(try_cast(props AS JSON), '$.k') IN ('UBIGINT', 'BIGINT')
       AND json_type(try_cast(props AS JSON)) = 'OBJECT'
       THEN CAST(json_extract(try_cast(props AS JSON), '$.k') AS BIGINT) END AS k
FROM events
"""

SOURCE_PUSHDOWN_SQL = f"""
SELECT t.* FROM ({TYPED_LANDING_RECORDS_SQL}) t
JOIN landing_lines l USING (line_id)
WHERE json_type(try_cast(l.value AS JSON)) = 'OBJECT'
  AND json_type(try_cast(l.value AS JSON), '$.new') = 'BOOLEAN'
  AND CAST(json_extract(try_cast(l.value AS JSON), '$.new') AS BOOLEAN)
"""

PARTITION_ROWS_SQL = f"SELECT type, count(*) AS rows FROM ({TRUSTED_ROWS_SQL}) GROUP BY type"

LINEITEM_ROWS_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       NULLIF(l_returnflag, '') AS l_returnflag, l_linestatus, l_shipdate
FROM lineitem
"""

def late_page_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files of a run written more than an hour after the run's first file."""
    lines = read_table(spark, tables_dir, "landing_lines").select("run_id", "file_path", "written_at")
    return profiles.late_files(lines, 1.0)


LATE_PAGE_REWRITES_SQL = """
WITH f AS (SELECT run_id, file_path, min(written_at) AS first_written, max(written_at) AS last_written,
                  count(*) AS lines FROM landing_lines GROUP BY run_id, file_path),
r AS (SELECT run_id, min(written_at) AS run_first_written FROM landing_lines GROUP BY run_id)
SELECT f.run_id, f.file_path, f.first_written, f.last_written, f.lines,
       date_diff('microsecond', r.run_first_written, f.first_written) / 3.6e9 AS delay_hours
FROM f JOIN r USING (run_id)
WHERE date_diff('microsecond', r.run_first_written, f.first_written) / 3.6e9 > 1.0
"""
