"""Streaming jobs: landing to trusted, enrichment, run states, arrival windows, page ingest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import workspace
from ..functions.entities import text_entities
from ..functions.json import is_blank, parse_declared
from ..operators import runlog
from ..plans.ingest import run_records
from ..schemas import TRUSTED_SCHEMA
from ..sources import api
from ..sources.landing import typed_json_scan
from ..sources.landing_files import read_pages, write_pages
from ..sources.tables import read_table


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A raw table read as a file stream (new files arrive as new micro-batches)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A table is one file or a folder of files; stream the folder, keep the table's files.
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if workspace.is_folder(spark, path):
        return spark.readStream.schema(schema).parquet(path)
    return reader.parquet(tables_dir)


def run_to_completion(writer, checkpoint: str, start: Callable) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = start(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- landing to trusted


def landing_to_trusted(lines: DataFrame, trusted_path: str, checkpoint: str) -> None:
    """Conform landing lines as they arrive; append them to the trusted table by type.

    The file sink commits each batch's files in its metadata log, so readers
    see every line exactly once across restarts.
    """
    rows = typed_json_scan(lines, TRUSTED_SCHEMA, keep=("line_id",)).withColumn(
        "type", F.when(F.col("type") != "", F.col("type"))
    )
    writer = rows.writeStream.format("parquet").partitionBy("type").outputMode("append")
    run_to_completion(writer, checkpoint, lambda w: w.start(trusted_path))


def streaming_landing_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = workspace.job_dir(spark, "stream_trusted")
    path = f"{root}/trusted/products"
    landing_to_trusted(table_stream(spark, tables_dir, "landing_lines"), path, f"{root}/_checkpoints/trusted")
    cols = ["line_id"] + [f.name for f in TRUSTED_SCHEMA.fields]
    # Without a schema, partition values such as 007 would be read as numbers.
    schema = StructType([StructField("line_id", LongType()), *TRUSTED_SCHEMA.fields])
    return spark.read.schema(schema).parquet(path).select(*cols)


# ---------------------------------------------------------------- enrichment


def enrich_stream(detector: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append analytics records (confident, reshaped entities) as answers arrive."""
    records = detector.select(
        "request_id", "sku", F.col("text").alias("name"), text_entities(F.col("text"), F.col("entities")).alias("entities")
    )
    writer = records.writeStream.format("parquet").outputMode("append")
    run_to_completion(writer, checkpoint, lambda w: w.start(out_path))


def streaming_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = workspace.job_dir(spark, "stream_enrich")
    path = f"{root}/analytics/products"
    enrich_stream(table_stream(spark, tables_dir, "detector_output"), path, f"{root}/_checkpoints/enrich")
    return spark.read.parquet(path).select("request_id", "sku", "name", "entities")


# ---------------------------------------------------------------- keyed upserts through foreachBatch


def _write_batch(path: str):
    """A foreachBatch writer that stores each batch under its id (replays overwrite it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_states(events: DataFrame, updates_path: str, checkpoint: str) -> None:
    """Keep each run's latest event (greatest event time, then event id).

    The running maximum is a streaming aggregation whose state lives in the
    checkpoint; repeated deliveries cannot change a maximum, and a late
    event with an older time never replaces a newer one.  State is kept for
    every run, so events of any lateness are accepted.
    """
    latest = events.groupBy("run_id").agg(
        F.max(F.struct("event_ts", "event_id", "step", "page_no", "state")).alias("e")
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(_write_batch(updates_path))
    run_to_completion(writer, checkpoint, lambda w: w.start())


def read_run_states(spark: SparkSession, updates_path: str) -> DataFrame:
    """The latest state per run from the stored updates."""
    if not workspace.exists(spark, updates_path):
        return spark.createDataFrame([], "run_id bigint, step string, page_no int, state string, event_ts timestamp_ntz")
    upd = spark.read.parquet(updates_path)
    best = upd.groupBy("run_id").agg(F.max("e").alias("e"))
    return best.select("run_id", "e.step", "e.page_no", "e.state", "e.event_ts")


def run_state_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = workspace.job_dir(spark, "stream_run_state")
    updates = f"{root}/run_state_updates"
    run_states(table_stream(spark, tables_dir, "run_log"), updates, f"{root}/_checkpoints/run_state")
    return read_run_states(spark, updates)


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_as_instant(ts):
    """A zone-less timestamp as the instant with the same UTC wall-clock time.

    Watermarks need instants; reading the wall clock as UTC keeps windows
    aligned to whole hours of the recorded times, whatever the session zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts))


def instant_as_ntz(ts):
    """The inverse of ``ntz_as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def arrival_counts(lines: DataFrame, updates_path: str, checkpoint: str, lateness: str = "48 hours") -> None:
    """Per hour of writing: running line counts per sku, late pages accepted for ``lateness``.

    The stream keeps one counter per (hour, sku); distinct skus per hour are
    derived from those counters when read.
    """
    sku = parse_declared(F.col("value"), TRUSTED_SCHEMA)["sku"]
    counted = (
        lines.where(~is_blank(F.col("value")))
        .select(ntz_as_instant(F.col("written_at")).alias("written_at"), sku.alias("sku"))
        .withWatermark("written_at", lateness)
        .groupBy(F.window("written_at", "1 hour").alias("w"), "sku")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    writer = counted.writeStream.outputMode("update").foreachBatch(_write_batch(updates_path))
    run_to_completion(writer, checkpoint, lambda w: w.start())


def read_arrival_windows(spark: SparkSession, updates_path: str) -> DataFrame:
    upd = spark.read.parquet(updates_path)
    # Update mode emits running counts; the last (largest) one per key is final.
    per_key = upd.groupBy("w", "sku").agg(F.max("n").alias("n"))
    return per_key.groupBy("w").agg(
        F.sum("n").alias("lines"), F.count("sku").alias("skus")
    ).select(
        instant_as_ntz(F.col("w.start")).alias("window_start"),
        instant_as_ntz(F.col("w.end")).alias("window_end"),
        "lines",
        "skus",
    )


def landing_arrival_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = workspace.job_dir(spark, "stream_arrivals")
    updates = f"{root}/arrival_updates"
    arrival_counts(table_stream(spark, tables_dir, "landing_lines"), updates, f"{root}/_checkpoints/arrivals")
    return read_arrival_windows(spark, updates)


# ---------------------------------------------------------------- page ingest


def ingest_pages_stream(spark: SparkSession, pages: DataFrame, runs: DataFrame, root: str) -> None:
    """Land each run's records once its stop page is known.

    Every micro-batch appends its fetch attempts to a responses table
    partitioned by run, then judges the runs it touched anew, reading their
    responses by partition.  Records of complete runs go to the batch's own
    landing folder, and the runs judged are listed beside it: the last batch
    that lists a run holds its records, so an attempt that arrives late
    replaces what was landed before.  A replayed batch overwrites its folders,
    so a restart neither repeats nor loses a run.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("run_id").parquet(f"{root}/responses/batch_id={batch_id}")
        touched = [r["run_id"] for r in batch.select("run_id").distinct().collect()]
        if not touched:
            return
        seen = spark.read.parquet(f"{root}/responses").where(F.col("run_id").isin(touched)).drop("batch_id")
        counted = api.page_counts(seen, runs)
        records = run_records(counted, api.run_outcomes(counted, runs), runs, "stop")
        if not records.isEmpty():
            write_pages(records, f"{root}/landing/products/batch_id={batch_id}", ("run_id", "page_no"), "all")
        judged = spark.createDataFrame([(r,) for r in touched], "run_id bigint")
        judged.write.mode("overwrite").parquet(f"{root}/judged_runs/batch_id={batch_id}")

    writer = pages.writeStream.foreachBatch(process)
    run_to_completion(writer, f"{root}/_checkpoints/pages", lambda w: w.start())


def read_ingested_pages(spark: SparkSession, root: str) -> DataFrame:
    """The records that ``ingest_pages_stream`` landed, each run's from the last batch that judged it."""
    if not workspace.exists(spark, f"{root}/landing/products"):
        return spark.createDataFrame([], "run_id bigint, page_no int, line_no int, record_json string")
    last = spark.read.parquet(f"{root}/judged_runs").groupBy("run_id").agg(F.max("batch_id").cast("bigint").alias("batch_id"))
    landed = read_pages(spark, f"{root}/landing/products", ("batch_id", "run_id", "page_no"))
    return landed.join(last, ["run_id", "batch_id"]).select("run_id", "page_no", "line_no", "record_json")


def streaming_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = workspace.job_dir(spark, "stream_pages")
    runs = read_table(spark, tables_dir, "ingest_runs")
    ingest_pages_stream(spark, table_stream(spark, tables_dir, "api_pages"), runs, root)
    return read_ingested_pages(spark, root).select(
        "run_id",
        "page_no",
        (F.col("line_no") - 1).cast("int").alias("position"),
        api.record_sku(F.col("record_json")).alias("sku"),
        "record_json",
    )


def run_state_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch answer of the run-state stream (for checking the stream against)."""
    return runlog.latest_state(runlog.dedupe_events(read_table(spark, tables_dir, "run_log")))
