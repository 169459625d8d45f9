"""Properties that must hold whatever the layout, and the shape of key plans."""

from __future__ import annotations

from pathlib import Path

import json
from pyspark.sql import functions as F

from lakepipe.operators import entities as ent
from lakepipe.plans import reporting
from lakepipe.sources.tables import read_table

RUNS = "run_id long, base_url string, data_key string, page_size int, first_page int, started_at timestamp"
PAGES = "fetch_id long, run_id long, page_no int, attempt int, requested_at timestamp, status_code int, body string"


def test_view_filter_reaches_the_scan(spark, data_root):
    view = reporting.reporting_view(spark, f"{data_root}/sf0.001")
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,bestbuy)]" in plan


def test_rule_enrichment_stays_in_the_jvm(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rules = ent.load_rules(read_table(spark, tables, "entity_rules"), langs=(None, "en"))
    rows = spark.read.parquet(f"{tables}/part.parquet").select(F.col("p_name").alias("name"))
    plan = ent.enrich(rows, rules, "name")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
