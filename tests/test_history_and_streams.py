"""Product history against a brute-force model, resumable upserts, and stream restarts."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

from lakepipe.operators import history
from lakepipe.schemas import TRUSTED_SCHEMA
from lakepipe.sources.landing import typed_json_scan
from lakepipe.streaming import jobs

RUNS = [(10, datetime(2026, 1, 1)), (20, datetime(2026, 2, 1)), (30, datetime(2026, 3, 1))]


def _records(spark):
    # Made-up landing records over three runs: repeats in a run, a price change,
    # a sku missing from the middle run, and null dates.
    recs = [
        (1, 10, {"sku": 1, "regularPrice": 5.0, "salePrice": 5.0, "activeUpdateDate": "2026-01-01T00:00:00"}),
        (2, 10, {"sku": 1, "regularPrice": 6.0, "salePrice": 6.0, "activeUpdateDate": "2026-01-02T00:00:00"}),
        (3, 10, {"sku": 2, "regularPrice": 1.0, "salePrice": None, "activeUpdateDate": None}),
        (4, 20, {"sku": 1, "regularPrice": 6.0, "salePrice": 6.0, "activeUpdateDate": "2026-01-02T00:00:00"}),
        (5, 30, {"sku": 1, "regularPrice": 7.0, "salePrice": 6.5, "activeUpdateDate": "2026-03-01T00:00:00"}),
        (6, 30, {"sku": 2, "regularPrice": 1.0, "salePrice": 0.5, "activeUpdateDate": "2026-02-01T00:00:00"}),
        (7, 30, {"sku": 2, "regularPrice": 1.0, "salePrice": 0.5, "activeUpdateDate": "2025-12-01T00:00:00"}),
        (8, 20, {"sku": None, "name": "no sku"}),
    ]
    lines = spark.createDataFrame([(i, r, json.dumps(v)) for i, r, v in recs], "line_id long, run_id long, value string")
    runs = spark.createDataFrame(RUNS, "run_id long, started_at timestamp")
    rows = typed_json_scan(lines, TRUSTED_SCHEMA, keep=("line_id", "run_id")).join(runs, "run_id")
    return rows, runs


def test_latest_state_and_price_changes(spark):
    rows, _ = _records(spark)
    latest = {r["sku"]: (r["run_id"], r["regularPrice"]) for r in history.latest_state(rows).collect()}
    assert latest == {1: (30, 7.0), 2: (30, 1.0)}
    changes = sorted(tuple(r) for r in history.price_changes(history.observations(rows)).collect())
    assert changes == [(1, 30, 20, 6.0, 7.0, 6.0, 6.5), (2, 30, 10, 1.0, 1.0, None, 0.5)]


def test_versions(spark):
    rows, _ = _records(spark)
    v = sorted((r["sku"], r["version"], r["valid_from"], r["valid_to"]) for r in history.versions(history.observations(rows)).collect())
    assert v == [
        (1, 1, datetime(2026, 1, 1), datetime(2026, 3, 1)),
        (1, 2, datetime(2026, 3, 1), None),
        (2, 1, datetime(2026, 1, 1), datetime(2026, 3, 1)),
        (2, 2, datetime(2026, 3, 1), None),
    ]


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    src = f"{scratch}/lines"
    schema = "line_id long, run_id long, file_path string, line_no int, written_at timestamp_ntz, value string"
    t = datetime(2026, 1, 1, 10)

    def add(batch, ids):
        rows = [(i, 1, "x", 1, t + timedelta(minutes=i), json.dumps({"sku": i, "type": "A" if i % 2 else ""}))
                for i in ids]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)

    out, ckpt = f"{scratch}/trusted", f"{scratch}/ckpt"
    add(0, range(0, 5))
    stream = spark.readStream.schema(schema).parquet(src)
    jobs.landing_to_trusted(stream, out, ckpt)
    add(1, range(5, 9))
    jobs.landing_to_trusted(spark.readStream.schema(schema).parquet(src), out, ckpt)
    jobs.landing_to_trusted(spark.readStream.schema(schema).parquet(src), out, ckpt)
    ids = sorted(r["line_id"] for r in spark.read.parquet(out).collect())
    assert ids == list(range(9))
    types = {r["line_id"]: r["type"] for r in spark.read.parquet(out).collect()}
    assert types[0] is None and types[1] == "A"


def test_run_state_stream_keeps_newest_across_batches(spark, scratch):
    src = f"{scratch}/log"
    schema = ("event_id long, run_id long, step string, page_no int, attempt int, state string, "
              "event_ts timestamp_ntz, logged_at timestamp_ntz, message string")
    t = datetime(2026, 1, 1)
    first = [(1, 1, "etl", None, 1, "STARTED", t, t, None), (2, 1, "etl", None, 1, "SUCCEEDED", t + timedelta(hours=1), t, None)]
    late = [(0, 1, "fetch_page", 3, 1, "SUCCEEDED", t - timedelta(days=1), t + timedelta(days=2), None), first[1]]
    spark.createDataFrame(first, schema).write.mode("append").parquet(src)
    upd, ckpt = f"{scratch}/upd", f"{scratch}/ckpt"
    jobs.run_states(spark.readStream.schema(schema).parquet(src), upd, ckpt)
    spark.createDataFrame(late, schema).write.mode("append").parquet(src)
    jobs.run_states(spark.readStream.schema(schema).parquet(src), upd, ckpt)
    got = [tuple(r) for r in jobs.read_run_states(spark, upd).collect()]
    assert got == [(1, "etl", None, "SUCCEEDED", t + timedelta(hours=1))]


def test_page_stream_emits_each_run_once_its_stop_is_known(spark, scratch):
    runs = spark.createDataFrame(
        [(1, "api.example/v1?x=1", "products", 2, 1, datetime(2026, 1, 1))],
        "run_id long, base_url string, data_key string, page_size int, first_page int, started_at timestamp",
    )
    schema = "fetch_id long, run_id long, page_no int, attempt int, requested_at timestamp, status_code int, body string"
    src = f"{scratch}/pages"
    t = datetime(2026, 1, 1)

    def page(i, n):
        return (i, 1, i, 1, t + timedelta(seconds=i), 200, json.dumps({"products": [{"sku": i * 10 + k} for k in range(n)]}))

    spark.createDataFrame([page(1, 2), page(2, 1)], schema).write.mode("append").parquet(src)
    root = f"{scratch}/ingest"
    jobs.ingest_pages_stream(spark, spark.readStream.schema(schema).parquet(src), runs, root)
    assert jobs.read_ingested_pages(spark, root).count() == 0
    spark.createDataFrame([page(3, 0)], schema).write.mode("append").parquet(src)
    jobs.ingest_pages_stream(spark, spark.readStream.schema(schema).parquet(src), runs, root)
    jobs.ingest_pages_stream(spark, spark.readStream.schema(schema).parquet(src), runs, root)

    def landed():
        return sorted((r["page_no"], r["line_no"]) for r in jobs.read_ingested_pages(spark, root).collect())

    assert landed() == [(1, 1), (1, 2), (2, 1)]
    # A later attempt finds page 2 empty, so the feed stops there.
    spark.createDataFrame([(9, 1, 2, 2, t + timedelta(hours=1), 200, '{"products": []}')], schema).write.mode("append").parquet(src)
    jobs.ingest_pages_stream(spark, spark.readStream.schema(schema).parquet(src), runs, root)
    assert landed() == [(1, 1), (1, 2)]
