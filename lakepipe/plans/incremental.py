"""Bringing an existing lake up to date with newly fetched runs.

Only runs that the landing zone does not hold are read.  Their records are
merged into the current-products table, one row per sku, and then added to
landing.  A run counts as loaded once it is in landing, so a refresh that was
stopped does its runs again, which changes no row twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from .. import workspace
from ..operators.joins import join_small
from ..schemas import LANDING_DATABASE, TRUSTED_COLUMNS, TRUSTED_DATABASE, TRUSTED_SCHEMA
from ..sources import api, catalog as cat
from ..sources.keyed_table import create_keyed_table, merge_latest
from ..sources.landing import trusted_rows
from ..sources.tables import read_table
from .ingest import run_records
from .reporting import create_equality_view

log = logging.getLogger(__name__)

TABLE = "current_products"
VIEW = "bestbuy_current_products"
#: A sku's row is that of the run that started last, then the last updated, then the last in place.
ORDER = ("started_at", "run_id", "activeUpdateDate", "place")
SCHEMA = StructType(
    TRUSTED_SCHEMA.fields + [StructField("run_id", LongType()), StructField("started_at", TimestampNTZType()), StructField("place", LongType())]
)


def _merge(spark: SparkSession, lines: DataFrame, runs: DataFrame) -> list[int]:
    """Merge ``lines`` (run_id, place, value) into the table; returns the buckets that changed."""
    records = trusted_rows(lines, keep=("run_id", "place"))
    started = runs.select("run_id", F.col("started_at").cast("timestamp_ntz").alias("started_at"))
    return merge_latest(spark, TRUSTED_DATABASE, TABLE, join_small(records, started, "run_id", "left", bound=runs), "sku", ORDER)


def _land(lines: DataFrame, path: str) -> None:
    """Add runs to landing as JSON lines, one folder per run; one that is there is replaced."""
    ordered = lines.repartition("run_id", F.floor(F.col("place") / (1 << 20))).sortWithinPartitions("run_id", "place")
    ordered.select("run_id", "value").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").text(path)


def _landed_runs(spark: SparkSession, path: str) -> DataFrame:
    """The runs that landing holds, by the list of its files; no line is read."""
    files = spark.read.format("binaryFile").load(path) if workspace.exists(spark, path) else None
    if files is None or "run_id" not in files.columns:
        return spark.createDataFrame([], "run_id long")
    return files.where("length > 0").select(F.col("run_id").cast("long").alias("run_id")).distinct()


def _register(spark: SparkSession, landing_path: str) -> None:
    landing = StructType.fromDDL("value string, run_id string")
    cat.register_table(spark, LANDING_DATABASE, TABLE, landing_path, landing, ("run_id",), "text")
    create_equality_view(spark, TRUSTED_DATABASE, VIEW, TABLE, "source", "bestbuy")


def start_lake(spark: SparkSession, lines: DataFrame, runs: DataFrame, landing_path: str) -> None:
    """Make the lake's tables from landed ``lines`` (run_id, line_id, value), in place of earlier ones."""
    create_keyed_table(spark, TRUSTED_DATABASE, TABLE, SCHEMA, lines.count())
    lines = lines.select("run_id", F.col("line_id").alias("place"), "value")
    _merge(spark, lines, runs)
    _land(lines, landing_path)
    _register(spark, landing_path)


def load_new_runs(spark: SparkSession, runs: DataFrame, pages: DataFrame, landing_path: str) -> list[int]:
    """Load runs of ``pages`` that are not in landing; returns the buckets of the table that changed.

    A run without an empty page, or with a faulty page before it, is reported
    with that page and adds nothing; the next refresh tries it again.
    """
    # All steps below read the new runs, so they are compared with landing once.
    new = workspace.materialize(spark, join_small(runs, _landed_runs(spark, landing_path), "run_id", "left_anti", bound=runs), "unloaded_runs")
    new_pages = join_small(pages, new.select("run_id"), "run_id", "left_semi", bound=runs)
    counted = workspace.materialize(spark, api.page_counts(new_pages, new), "new_pages")
    outcomes = workspace.materialize(spark, api.run_outcomes(counted, new), "new_runs")
    for run in outcomes.where("status = 'failed'").toLocalIterator():
        log.warning("run %s is not loaded: page %s is at fault", run["run_id"], run["bad_page"])
    place = F.col("page_no").cast("long") * (1 << 32) + F.col("position")
    records = run_records(counted, outcomes, new, "stop").select("run_id", place.alias("place"), F.col("record_json").alias("value"))
    if outcomes.where("status = 'ok'").isEmpty():
        return []
    changed = _merge(spark, records, new)
    _land(records, landing_path)
    _register(spark, landing_path)
    return changed


def incremental_lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fetched runs that the lake of all landing lines lacks; returns the current row of each product."""
    runs = read_table(spark, tables_dir, "ingest_runs")
    landing_path = f"{workspace.job_dir(spark, 'incremental')}/landing/products"
    start_lake(spark, read_table(spark, tables_dir, "landing_lines").select("run_id", "line_id", "value"), runs, landing_path)
    load_new_runs(spark, runs, read_table(spark, tables_dir, "api_pages"), landing_path)
    return cat.catalog_table_scan(spark, TRUSTED_DATABASE, TABLE).select(*TRUSTED_COLUMNS, "run_id")
