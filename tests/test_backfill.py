"""A backfill that is stopped after each step in turn ends like one that is not."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lakepipe.operators.entities import EntityRule
from lakepipe.plans import backfill
from lakepipe.plans.backfill import STEPS, TABLE, VIEW, Backfill

RUNS = "run_id long, base_url string, data_key string, page_size int, first_page int, started_at timestamp_ntz"
PAGES = "fetch_id long, run_id long, page_no int, attempt int, requested_at timestamp_ntz, status_code int, body string"
TABLES = (f"retail_landing.{TABLE}", f"retail_trusted.{TABLE}", f"retail_trusted.{VIEW}", f"retail_analytics.{TABLE}")


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up runs, the later one first; run 3 lacks a page, and run 4 was never fetched."""
    start = datetime(2026, 1, 1)
    runs = [(n, "feed.example", "products", None, None, start - timedelta(days=n)) for n in (1, 2, 3, 4)]

    def page(run, number, *records):
        return (run * 10 + number, run, number, 1, start, 200, json.dumps({"products": records}))

    first = {"sku": 1, "name": "acme tv", "source": "bestbuy", "type": "A"}
    pages = [page(1, 1, first, first), page(1, 2, {"sku": 2, "name": None}), page(1, 3), page(2, 1, {**first, "sku": 7}), page(2, 2), page(3, 2)]
    return spark.createDataFrame(runs, RUNS), spark.createDataFrame(pages, PAGES), [EntityRule(1, None, "BRAND", "acme", 0.9)]


def tables(spark) -> list:
    return [sorted(map(str, spark.table(name).collect())) for name in TABLES]


def test_stopped_backfill_goes_on_from_the_journal(spark, scratch, feed, monkeypatch):
    whole = Backfill(spark, f"{scratch}/whole", *feed)
    journal = {(r.run_id, r.step): (r.status, r.rows) for r in whole.load().collect()}
    assert [journal[1, step] for step in STEPS] == [("succeeded", n) for n in (3, None, 3, None, 2, 3, None)]
    assert [journal[2, step][1] for step in STEPS] == [1, None, 1, None, 1, 1, None]
    assert [journal[3, step] for step in STEPS] == [("failed", None)] + [("not_run", None)] * 6
    assert len(journal) == 21
    expected = tables(spark)
    assert [len(rows) for rows in expected] == [4, 4, 3, 4]

    files = {f: f.stat().st_mtime_ns for f in Path(scratch).rglob("*") if f.is_file()}
    whole.load()
    assert {f: f.stat().st_mtime_ns for f in Path(scratch).rglob("*") if f.is_file()} == files

    # Stops after a step's work, before the journal says that it is done.
    note, steps_done = Backfill.note, []

    def stop_once(self, run_id, step, status, rows=None):
        if status == "succeeded" and (run_id, step) not in steps_done:
            steps_done.append((run_id, step))
            raise KeyboardInterrupt
        note(self, run_id, step, status, rows)

    monkeypatch.setattr(Backfill, "note", stop_once)
    for _ in range(2 * len(STEPS)):
        with pytest.raises(KeyboardInterrupt):
            Backfill(spark, f"{scratch}/stopped", *feed).load()
    found = Backfill(spark, f"{scratch}/stopped", *feed).load()
    assert {(r.run_id, r.step): (r.status, r.rows) for r in found.collect()} == journal
    assert tables(spark) == expected


def test_more_runs_take_no_more_jobs(spark, scratch, monkeypatch):
    """Made-up runs with one record each, but for the first, which has none."""
    start = datetime(2026, 1, 1)

    def jobs_and_journal(name: str, count: int) -> tuple[int, list]:
        runs = [(n, "feed.example", "products", None, None, start + timedelta(days=n)) for n in range(count)]
        pages = [(10 * n, n, 1, 1, start, 200, json.dumps({"products": [{"sku": n}] if n else []})) for n in range(count)]
        pages += [(10 * n + 1, n, 2, 1, start, 200, '{"products": []}') for n in range(count)]
        spark.sparkContext.setJobGroup(name, name)
        load = Backfill(spark, f"{scratch}/{name}", spark.createDataFrame(runs, RUNS), spark.createDataFrame(pages, PAGES), [])
        journal = load.load().collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), sorted(map(tuple, journal))

    few, _ = jobs_and_journal("few", 2)
    many, journal = jobs_and_journal("many", 12)
    assert many <= few + 5
    assert {(run, rows) for run, step, _, rows in journal if step == "enrich"} == {(n, min(n, 1)) for n in range(12)}
    monkeypatch.setattr(backfill, "RUNS_AT_ONCE", 5)
    assert jobs_and_journal("parts", 12)[1] == journal
