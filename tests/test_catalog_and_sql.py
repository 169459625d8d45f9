"""Catalog registration, file discovery, schema drift and SQL statement lists."""

from __future__ import annotations

from datetime import datetime

import pytest

from lakepipe.operators import files
from lakepipe.plans.reporting import SqlStatementError, fill_template, run_sql_list

FILES = "file_id long, crawl_id long, zone string, path string, size_bytes long, modified_at timestamp, listed_at timestamp"


def _listing(spark, rows):
    t = datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, c, "trusted", p, s, t, datetime(2026, 1, c)) for i, (c, p, s) in enumerate(rows)], FILES
    )


def test_decoys_are_left_out(spark):
    df = _listing(spark, [(1, "trusted/products/_SUCCESS", 0), (1, "trusted/products/part-00000-x_SUCCESS", 0),
                          (1, "trusted/products/type=A/.x.json.crc", 1), (1, "trusted/products/type=A/y.crc", 1),
                          (1, "trusted/products/type=A/p.parquet", 5), (1, "trusted/products/type=A_$folder$", 0)])
    assert sorted(r["path"] for r in files.data_files(df).collect()) == [
        "trusted/products/type=A/p.parquet", "trusted/products/type=A_$folder$"]


def test_partitions_and_deprecation(spark):
    df = _listing(spark, [
        (1, "trusted/products/type=A/p.parquet", 5), (1, "trusted/products/type=B/p.parquet", 5),
        (1, "trusted/products/type=__HIVE_DEFAULT_PARTITION__/p.parquet", 5),
        (1, "trusted/products/type=B/_temporary/0/q.parquet", 5),
        (2, "trusted/products/type=A/p.parquet", 7),
    ])
    parts = sorted((r["crawl_id"], r["type"] or "", r["data_files"]) for r in files.partitions_with_data(df).collect())
    assert parts == [(1, "", 1), (1, "A", 1), (1, "B", 1), (2, "A", 1)]
    status = sorted(tuple(r) for r in files.partition_status(df).collect())
    assert status == [(1, "A", "active"), (1, "B", "active"), (1, "__HIVE_DEFAULT_PARTITION__", "active"),
                      (2, "A", "active"), (2, "B", "deprecated"), (2, "__HIVE_DEFAULT_PARTITION__", "deprecated")]


def test_column_drift(spark):
    cols = "crawl_id long, crawled_at timestamp, database_name string, table_name string, column_name string, data_type string, ordinal int, is_partition boolean"
    rows = [
        (1, datetime(2026, 1, 1), "db", "t", "a", "bigint", 0, False),
        (1, datetime(2026, 1, 1), "db", "t", "b", "string", 1, False),
        (2, datetime(2026, 1, 2), "db", "t", "a", "string", 0, False),
        (2, datetime(2026, 1, 2), "db", "t", "c", "double", 2, False),
        (2, datetime(2026, 1, 2), "db", "t", "c", "double", 2, False),
    ]
    drift = sorted(tuple(r) for r in files.column_drift(spark.createDataFrame(rows, cols)).collect())
    assert drift == [(2, "db", "t", "a", "type_changed", "bigint", "string"),
                     (2, "db", "t", "b", "removed", "string", None),
                     (2, "db", "t", "c", "added", None, "double")]


def test_names_are_quoted_identifiers():
    assert fill_template("SELECT {key} FROM reporting_{view}", {"key": "sku", "view": "x y"}) == \
        "SELECT `sku` FROM `reporting_x y`"


def test_list_stops_at_first_failure(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sqlbatch_test")
    statements = [
        (1, "one.sql", "CREATE OR REPLACE VIEW v1 AS SELECT 1 AS x"),
        (2, "two.sql", "SELEC broken"),
        (3, "three.sql", "CREATE OR REPLACE VIEW v3 AS SELECT 3 AS x"),
    ]
    with pytest.raises(SqlStatementError) as err:
        run_sql_list(spark, "nightly", statements, {}, "sqlbatch_test")
    assert "nightly" in str(err.value) and "2" in str(err.value) and "two.sql" in str(err.value)
    assert spark.catalog.tableExists("sqlbatch_test.v1")
    assert not spark.catalog.tableExists("sqlbatch_test.v3")
    out = run_sql_list(spark, "nightly", statements, {}, "sqlbatch_test", raise_on_failure=False)
    assert [o.status for o in out] == ["succeeded", "failed", "not_run"]
