"""The ETL job: landing JSON lines to the trusted, partitioned Parquet table.

extract (declared-schema scan) -> transform hook -> conform -> load, as one
narrow plan with no shuffle: the write is the only action.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import workspace
from ..operators.transforms import conform_schema
from ..schemas import PRODUCTS_TABLE, SOURCE_SCHEMA, TRUSTED_DATABASE, TRUSTED_SCHEMA
from ..sources.catalog import catalog_table_scan, register_table
from ..sources.landing import typed_json_scan
from ..sources.parquet import read_partitioned_parquet, write_partitioned_parquet
from ..sources.tables import read_table


@dataclass(frozen=True)
class EtlSpec:
    """What an ETL job needs: schemas, a transform hook and the partitioning."""

    source_schema: StructType = SOURCE_SCHEMA
    target_schema: StructType = TRUSTED_SCHEMA
    partition_cols: Sequence[str] = ("type",)
    transform: Callable[[DataFrame], DataFrame] = lambda df: df
    compression: str = "gzip"


PRODUCTS_ETL = EtlSpec()
#: Text that a task of the folder ETL reads, however many files hold it.
TASK_BYTES = 128 << 20


def extract(lines: DataFrame, spec: EtlSpec = PRODUCTS_ETL) -> DataFrame:
    """Parse landing lines with the source schema (blank lines dropped)."""
    return typed_json_scan(lines, spec.source_schema, keep=())


def transform(records: DataFrame, spec: EtlSpec = PRODUCTS_ETL) -> DataFrame:
    """Apply the job's hook, then conform to the target schema by name."""
    return conform_schema(spec.transform(records), spec.target_schema)


def load(rows: DataFrame, path: str, spec: EtlSpec = PRODUCTS_ETL) -> None:
    """Replace the table at ``path`` with gzip Parquet partitioned as declared."""
    write_partitioned_parquet(rows, path, spec.partition_cols, spec.compression)


def run_etl(
    spark: SparkSession,
    lines: DataFrame,
    path: str,
    spec: EtlSpec = PRODUCTS_ETL,
    database: str | None = TRUSTED_DATABASE,
    table: str = PRODUCTS_TABLE,
) -> DataFrame:
    """Run extract, transform and load, register the table, return it as read back.

    Any failure raises; nothing is registered for a failed write.
    """
    load(transform(extract(lines, spec), spec), path, spec)
    if database is None:
        return read_partitioned_parquet(spark, path, spec.target_schema)
    register_table(spark, database, table, path, spec.target_schema, spec.partition_cols)
    cols = [f.name for f in spec.target_schema.fields]
    return catalog_table_scan(spark, database, table).select(*cols)


def run_folder_etl(spark: SparkSession, source: str, target: str, spec: EtlSpec = PRODUCTS_ETL) -> DataFrame:
    """Run the ETL from the JSON-lines files at any depth of ``source`` to a table at ``target``; returns it as read back.

    Names of folders and files don't matter, and the source stays as it is.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(source)
    # Spark puts only a few dozen small files in a task, and each task writes a file for each partition value.
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(workspace.size_of(spark, source) / TASK_BYTES))
    return run_etl(spark, lines.coalesce(tasks), target, spec, database=None)


def build_trusted(spark: SparkSession, tables_dir: str, name: str = "trusted") -> tuple[DataFrame, str]:
    """Run the products ETL over every landing line; return (table, path)."""
    lines = read_table(spark, tables_dir, "landing_lines").select("value")
    path = f"{workspace.job_dir(spark, name)}/trusted/products"
    return run_etl(spark, lines, path), path


def etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole ETL job over all landing lines; returns the registered trusted table."""
    table, _ = build_trusted(spark, tables_dir, "etl_job")
    return table
