"""Crawled schema changes in the catalog: tables, their views, and what the files can't be read as."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from lakepipe.plans.crawls import sync_schemas
from lakepipe.schemas import TRUSTED_SCHEMA
from lakepipe.sources import catalog as cat
from lakepipe.sources.landing import typed_json_scan
from lakepipe.sources.parquet import write_partitioned_parquet

CRAWLED = "crawl_id long, crawled_at timestamp, database_name string, table_name string, column_name string, data_type string, ordinal int, is_partition boolean"


def crawl_rows(n: int, database: str, table: str, columns) -> list[tuple]:
    return [(n, datetime(2026, 1, 1) + timedelta(hours=n), database, table, name, kind, k, part) for k, (name, kind, part) in enumerate(columns)]


def columns_of(spark, name: str) -> dict:
    return {c.name.lower(): (cat.plain_type(c.dataType), c.isPartition) for c in spark.catalog.listColumns(name)}


@pytest.fixture()
def products(spark, scratch):
    """A registered table with one row, partitioned by type."""
    lines = spark.createDataFrame([(1, '{"sku": 1, "type": "A", "source": "bestbuy", "regularPrice": 2.5}')], "line_id long, value string")
    write_partitioned_parquet(typed_json_scan(lines, keep=()), f"{scratch}/table", ("type",))
    cat.register_table(spark, "sync_db", "products", f"{scratch}/table", TRUSTED_SCHEMA, ("type",))
    return [(f.name.lower(), f.dataType.simpleString(), f.name == "type") for f in TRUSTED_SCHEMA.fields]


def test_added_column_reaches_views_of_views_and_rows_stay(spark, products):
    spark.sql("CREATE OR REPLACE VIEW sync_db.every AS SELECT * FROM sync_db.products")
    spark.sql("CREATE OR REPLACE VIEW sync_db.again AS SELECT * FROM `sync_db`.`every` WHERE sku = 1")
    spark.sql("CREATE OR REPLACE VIEW sync_db.skus AS SELECT sku FROM sync_db.products")
    rows = crawl_rows(1, "sync_db", "products", products) + crawl_rows(2, "sync_db", "products", [*products, ("Reviews", "BIGINT", False)])
    assert sync_schemas(spark, spark.createDataFrame(rows, CRAWLED)) == []
    for name in ("products", "every", "again", "reporting_products"):
        assert "reviews" in columns_of(spark, f"sync_db.{name}")
        row = spark.table(f"sync_db.{name}").first()
        assert (row["sku"], row["reviews"], row["regularPrice"], row["type"]) == (1, None, 2.5, "A")
    assert spark.table("sync_db.skus").columns == ["sku"]


def test_retyped_and_removed_columns_are_applied_and_reported(spark, products):
    retyped = [(n, "string" if n == "regularprice" else t, p) for n, t, p in products if n != "source"]
    rows = spark.createDataFrame(crawl_rows(1, "sync_db", "products", products) + crawl_rows(2, "sync_db", "products", retyped), CRAWLED)
    assert sync_schemas(spark, rows) == [("sync_db", "products", "regularPrice", "string", "double")]
    assert columns_of(spark, "sync_db.products") == {n: (t, p) for n, t, p in retyped}
    assert "source" not in columns_of(spark, "sync_db.reporting_products")
    assert [r.sku for r in spark.table("sync_db.products").select("sku").collect()] == [1]


def test_replay_equals_the_latest_crawls_and_is_done_once(spark, monkeypatch):
    draw, rows, latest = random.Random(6), [], {}
    for n in range(12):
        table = draw.choice(("one", "two"))
        names = draw.sample(["a", "B", "b", "c", "d"], 4)
        columns = [(name, draw.choice(("bigint", "string", "array<struct<Entity:string, x:int>>")), False) for name in names] + [("day", "string", table == "two")]
        rows += crawl_rows(n, "replay_db", table, columns)
        kept: dict = {}
        for name, kind, part in columns:
            kept.setdefault(name.lower(), (cat.plain_type(kind), part))
        latest[table] = kept
    draw.shuffle(rows)
    crawls = spark.createDataFrame(rows, CRAWLED)
    sync_schemas(spark, crawls)
    for table, columns in latest.items():
        assert columns_of(spark, f"replay_db.{table}") == columns
        assert columns_of(spark, f"replay_db.reporting_{table}") == {n: (t, False) for n, (t, _) in columns.items()}

    def fail(*_):
        raise AssertionError("a crawl was applied again")

    monkeypatch.setattr(cat, "set_columns", fail)
    sync_schemas(spark, crawls)
