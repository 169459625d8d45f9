"""Loading all fetched runs into the lake, oldest first, from a journal that a stopped load goes on from.

Runs go through the steps many at a time, so a step is a few Spark jobs however
many runs there are.  Every step writes only the folders or catalog entries of
its runs, so doing it again after a stop gives the same.  The journal gets lines
for each run before and after each step; what it says is done is not done again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import workspace
from ..operators import entities as ent
from ..operators.joins import join_small
from ..schemas import ANALYTICS_DATABASE, ANALYTICS_SCHEMA, LANDING_DATABASE, TRUSTED_DATABASE, TRUSTED_SCHEMA
from ..sources import api, catalog as cat
from ..sources.landing import trusted_rows
from ..sources.tables import read_table
from .enrichment import enrich_trusted
from .ingest import run_records
from .reporting import create_equality_view

log = logging.getLogger(__name__)

TABLE = "products_by_run"
VIEW = "bestbuy_products_by_run"
STEPS = ("fetch_page", "crawl_landing", "etl", "crawl_trusted", "create_view", "enrich", "crawl_analytics")
JOURNAL = "entry long, run_id long, step string, status string, rows long"
RUN_ID = StructField("run_id", LongType())
#: Runs that go through the steps together; their ids are listed in filters and catalog statements.
RUNS_AT_ONCE = 1_000


class Backfill:
    """The lake under ``root`` and the steps that load a run into it."""

    def __init__(self, spark: SparkSession, root: str, runs: DataFrame, pages: DataFrame, rules: list[ent.EntityRule]):
        self.spark, self.root, self.rules = spark, root.rstrip("/"), rules
        self.runs = join_small(runs, pages.select("run_id").distinct(), "run_id", "left_semi", bound=runs)
        self.pages = pages
        self.noted: list[tuple] = []

    def folder(self, zone: str) -> str:
        return f"{self.root}/{zone}/{TABLE}"

    def write(self, rows: DataFrame, zone: str, fmt: str, **options: str) -> None:
        """Replace the folders of the runs in ``rows``, and no others."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
        writer.partitionBy("run_id").format(fmt).save(self.folder(zone))

    def landed(self, runs: list[int]) -> DataFrame:
        # The text source takes only string columns.
        lines = self.spark.read.schema("value string, run_id string").text(self.folder("landing"))
        return lines.where(F.col("run_id").isin([str(run) for run in runs])).select("value", F.col("run_id").cast("long").alias("run_id"))

    def stored(self, zone: str, schema: StructType, fmt: str, runs: list[int]) -> DataFrame:
        table = self.spark.read.schema(StructType([*schema.fields, RUN_ID])).format(fmt).load(self.folder(zone))
        return table.where(F.col("run_id").isin(runs))

    # ------------------------------------------------------------ journal

    def journal(self) -> DataFrame:
        """One row for each run and step: ``succeeded``, ``failed`` or ``not_run``, and the rows it wrote."""
        path = f"{self.root}/journal"
        written = self.spark.read.schema(JOURNAL).parquet(path) if workspace.exists(self.spark, path) else self.spark.createDataFrame([], JOURNAL)
        done = written.where("status != 'started'").groupBy("run_id", "step").agg(F.max(F.struct("entry", "status", "rows")).alias("last"))
        steps = self.runs.select("run_id", F.explode(F.array(*map(F.lit, STEPS))).alias("step"))
        found = steps.join(done, ["run_id", "step"], "left")
        return found.select("run_id", "step", F.coalesce("last.status", F.lit("not_run")).alias("status"), F.col("last.rows").alias("rows"))

    def note(self, run_id: int, step: str, status: str, rows: int | None = None) -> None:
        self.entry += 1
        self.noted.append((self.entry, run_id, step, status, rows))

    def save_notes(self) -> None:
        """Add all lines noted since the last time to the journal, in one file."""
        self.spark.createDataFrame(self.noted, JOURNAL).coalesce(1).write.mode("append").parquet(f"{self.root}/journal")
        self.noted = []

    # ------------------------------------------------------------ steps

    # Each step takes run ids and returns the rows of every run that it succeeded for.

    def fetch_page(self, runs: list[int]) -> dict[int, int]:
        of_runs, pages = (t.where(F.col("run_id").isin(runs)) for t in (self.runs, self.pages))
        counted = workspace.materialize(self.spark, api.page_counts(pages, of_runs).drop("body"), "run_pages")
        outcomes = workspace.materialize(self.spark, api.run_outcomes(counted, of_runs), "run_outcomes")
        good = []
        for run in outcomes.collect():
            if run.status == "ok":
                good.append(run.run_id)
            else:
                log.warning("run %s has %s", run.run_id, "no end" if run.bad_page is None else f"no usable page {run.bad_page}")
        lines = run_records(counted, outcomes, of_runs, "stop").select("run_id", F.col("record_json").alias("value"))
        # Few files for each run, and more than one task for a large one.
        self.write(lines.hint("rebalance", "run_id"), "landing", "text")
        return rows_by_run(self.landed(good), good)

    def etl(self, runs: list[int]) -> dict[int, int]:
        self.write(trusted_rows(self.landed(runs), keep=("run_id",)), "trusted", "parquet", compression="gzip")
        return rows_by_run(self.stored("trusted", TRUSTED_SCHEMA, "parquet", runs), runs)

    def create_view(self, runs: list[int]) -> dict[int, int]:
        create_equality_view(self.spark, TRUSTED_DATABASE, VIEW, TABLE, "source", "bestbuy")
        return rows_by_run(self.spark.table(cat.qualified(TRUSTED_DATABASE, VIEW)).where(F.col("run_id").isin(runs)), runs)

    def enrich(self, runs: list[int]) -> dict[int, int]:
        rows = self.stored("trusted", TRUSTED_SCHEMA, "parquet", runs)
        self.write(enrich_trusted(rows, self.rules, keep=("run_id",)), "analytics", "json", ignoreNullFields="false")
        return rows_by_run(self.stored("analytics", ANALYTICS_SCHEMA, "json", runs), runs)

    def crawl(self, runs: list[int], zone: str, database: str, schema: StructType, fmt: str) -> dict[int, None]:
        """Register the runs' folders as partitions of the zone's table, which is made first if need be."""
        location = self.folder(zone)
        known = self.spark.catalog.databaseExists(database) and self.spark.catalog.tableExists(f"{database}.{TABLE}")
        if not known or cat.table_location(self.spark, database, TABLE).removeprefix("file:") != location.removeprefix("file:"):
            cat.register_table(self.spark, database, TABLE, location, StructType([*schema.fields, RUN_ID]), ("run_id",), fmt)
        partitions = " ".join(f"PARTITION (run_id = {run})" for run in runs)
        self.spark.sql(f"ALTER TABLE {cat.qualified(database, TABLE)} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(f"{database}.{TABLE}")
        return dict.fromkeys(runs)

    def steps(self) -> dict[str, Callable[[list[int]], dict]]:
        landing = partial(self.crawl, zone="landing", database=LANDING_DATABASE, schema=TRUSTED_SCHEMA, fmt="json")
        trusted = partial(self.crawl, zone="trusted", database=TRUSTED_DATABASE, schema=TRUSTED_SCHEMA, fmt="parquet")
        analytics = partial(self.crawl, zone="analytics", database=ANALYTICS_DATABASE, schema=ANALYTICS_SCHEMA, fmt="json")
        return dict(zip(STEPS, (self.fetch_page, landing, self.etl, trusted, self.create_view, self.enrich, analytics)))

    # ------------------------------------------------------------ the load

    def load(self) -> DataFrame:
        """Do every step that the journal does not show as done; returns the journal.

        A run whose pages are faulty is reported and left out; other runs still load.
        """
        states = {(r["run_id"], r["step"]): r["status"] for r in self.journal().collect()}
        path = f"{self.root}/journal"
        self.entry = self.spark.read.schema(JOURNAL).parquet(path).agg(F.max("entry")).first()[0] or 0 if workspace.exists(self.spark, path) else 0
        order = [r["run_id"] for r in self.runs.orderBy("started_at", "run_id").select("run_id").collect()]
        for first in range(0, len(order), RUNS_AT_ONCE):
            runs = order[first : first + RUNS_AT_ONCE]
            for step, act in self.steps().items():
                runs = [run for run in runs if states[run, step] != "failed"]
                due = [run for run in runs if states[run, step] != "succeeded"]
                if not due:
                    continue
                for run in due:
                    self.note(run, step, "started")
                self.save_notes()
                rows = act(due)
                for run in due:
                    states[run, step] = "succeeded" if run in rows else "failed"
                    self.note(run, step, states[run, step], rows.get(run))
                self.save_notes()
                runs = [run for run in runs if states[run, step] == "succeeded"]
        return self.journal()


def rows_by_run(rows: DataFrame, runs: list[int]) -> dict[int, int]:
    """The number of rows of each of ``runs``, which may have none."""
    return dict.fromkeys(runs, 0) | {r["run_id"]: r["count"] for r in rows.groupBy("run_id").count().collect()}


def resumable_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every fetched run into a new lake; returns the journal."""
    rules = ent.load_rules(read_table(spark, tables_dir, "entity_rules"), langs=(None, "en"))
    runs, pages = read_table(spark, tables_dir, "ingest_runs"), read_table(spark, tables_dir, "api_pages")
    return Backfill(spark, f"{workspace.job_dir(spark, 'backfill')}/lake", runs, pages, rules).load()
