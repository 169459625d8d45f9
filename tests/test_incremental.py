"""Merging runs into the current-products table: rows, untouched files, second and stopped refreshes."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

import pytest

from lakepipe.plans import incremental
from lakepipe.schemas import TRUSTED_DATABASE
from lakepipe.sources import keyed_table

RUNS = "run_id long, base_url string, data_key string, page_size int, first_page int, started_at timestamp_ntz"
PAGES = "fetch_id long, run_id long, page_no int, attempt int, requested_at timestamp_ntz, status_code int, body string"


def files_of(spark) -> dict[str, float]:
    """Data files of the table's current partitions, with their times."""
    found = {f.removeprefix("file://") for f in spark.table(f"{TRUSTED_DATABASE}.{incremental.TABLE}").inputFiles()}
    return {f: os.stat(f).st_mtime_ns for f in found}


def current(spark) -> dict:
    return {r.sku: (r.run_id, r.name) for r in spark.table(f"{TRUSTED_DATABASE}.{incremental.TABLE}").collect()}


@pytest.fixture()
def lake(spark, scratch):
    """Made-up products of runs 1 and 2 in landing; run 3 has a newer record of one product, and run 4 no end."""
    start = datetime(2026, 1, 1)
    runs = [(n, "feed.example", "products", None, None, start + timedelta(days=n)) for n in (1, 2, 3, 4)]
    lines = [(1 + k % 2, k, json.dumps({"sku": k // 2, "name": f"n{k}"})) for k in range(400)]
    body = json.dumps({"products": [{"sku": 7, "name": "newest", "source": "bestbuy"}, {"name": "no sku"}]})
    pages = [(1, 3, 1, 1, start, 200, body), (2, 3, 2, 1, start, 200, '{"products": []}'), (3, 4, 1, 1, start, 200, body)]
    runs, pages = spark.createDataFrame(runs, RUNS), spark.createDataFrame(pages, PAGES)
    path = f"{scratch}/landing"
    incremental.start_lake(spark, spark.createDataFrame(lines, "run_id long, line_id long, value string"), runs, path)
    return runs, pages, path


def test_a_new_run_rewrites_only_its_buckets_and_only_once(spark, lake):
    runs, pages, path = lake
    before, rows = files_of(spark), current(spark)
    assert len(rows) == 200 and rows[7] == (2, "n15")
    changed = incremental.load_new_runs(spark, runs, pages, path)
    after = files_of(spark)
    assert len(changed) == 1 and len(before.keys() - after.keys()) == 1
    assert {f: t for f, t in before.items() if f in after} == {f: t for f, t in after.items() if f in before}
    assert current(spark) == {**rows, 7: (3, "newest")}
    assert [r.sku for r in spark.table(f"{TRUSTED_DATABASE}.{incremental.VIEW}").collect()] == [7]
    assert incremental.load_new_runs(spark, runs, pages, path) == []
    assert files_of(spark) == after
    assert sorted(os.listdir(path))[-3:] == ["run_id=1", "run_id=2", "run_id=3"]


def test_landed_runs_are_listed_once_and_without_reading_lines(spark, lake, scratch, monkeypatch):
    runs, pages, path = lake
    os.makedirs(f"{path}/run_id=8")
    open(f"{path}/run_id=8/part-0.txt", "w").close()
    landed = incremental._landed_runs(spark, path)
    assert {r.run_id for r in landed.collect()} == {1, 2}
    assert "FileScan text" not in landed._jdf.queryExecution().toString()
    os.makedirs(f"{scratch}/empty")
    assert incremental._landed_runs(spark, f"{scratch}/empty").collect() == incremental._landed_runs(spark, f"{scratch}/none").collect() == []
    used, counts = [], incremental.api.page_counts
    monkeypatch.setattr(incremental.api, "page_counts", lambda pages, new: used.append(new) or counts(pages, new))
    incremental.load_new_runs(spark, runs, pages, path)
    # The steps that follow read the list of new runs, not landing.
    assert used and not any(path in file for new in used for file in new.inputFiles())


def test_a_refresh_stopped_before_landing_is_done_again(spark, lake, monkeypatch):
    runs, pages, path = lake
    land = incremental._land

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_land", stop)
    with pytest.raises(RuntimeError):
        incremental.load_new_runs(spark, runs, pages, path)
    monkeypatch.setattr(incremental, "_land", land)
    merged = files_of(spark)
    assert incremental.load_new_runs(spark, runs, pages, path) == []
    assert files_of(spark) == merged and current(spark)[7] == (3, "newest")
    assert os.path.isdir(f"{path}/run_id=3")


def test_merges_in_any_order_keep_the_greatest_row(spark):
    draw = random.Random(2)
    schema = "k string, a int, b string, v int"
    rows = [(draw.choice([None, "", *"abcdefgh"]), draw.choice((None, 1, 2)), draw.choice((None, "x", "y")), n) for n in range(200)]
    best: dict = {}
    for k, a, b, v in rows:
        order = (a is not None, a or 0, b is not None, b or "", v)
        if k is not None:
            best[k] = max(best.get(k, ((),)), (order, a, b, v))
    keyed_table.create_keyed_table(spark, "keyed_db", "t", spark.createDataFrame([], schema).schema, 10)
    for part in (rows[150:], rows[:60], rows[60:150], rows[:10]):
        keyed_table.merge_latest(spark, "keyed_db", "t", spark.createDataFrame(part, schema), "k", ("a", "b", "v"))
    found = spark.table("keyed_db.t").collect()
    assert {r.k: (r.a, r.b, r.v) for r in found} == {k: entry[1:] for k, entry in best.items()}
    assert len(found) == len(best)
