"""Declared-schema parsing of landing lines, and the trusted table's write and read."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lakepipe.operators.transforms import MissingColumnError, conform_schema, equality_filter, stringify_columns
from lakepipe.schemas import SOURCE_SCHEMA, TRUSTED_SCHEMA
from lakepipe.sources.landing import trusted_rows, typed_json_scan
from lakepipe.sources.parquet import read_partitioned_parquet, write_partitioned_parquet


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_wrong_types_missing_and_extra_fields(spark):
    # Deliberately broken records, made up for this test.
    values = [
        '{"sku": 1, "name": "a", "extra": 5}',
        '{"name": "missing sku"}',
        '{"sku": "bad", "name": "kept", "regularPrice": 2}',
        '{"sku": "12", "name": 12, "active": "true", "salePrice": "1.5"}',
        '{"sku": 3, "name": "truncated"',
        "[1, 2]",
        "",
        "   \t",
        '{"Sku": 4, "name": "caf\\u00e9 \\"55\\""}',
    ]
    got = {r["line_id"]: r for r in typed_json_scan(_lines(spark, values)).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5, 8}
    assert got[0]["sku"] == 1 and got[0]["name"] == "a"
    assert got[1]["sku"] is None and got[1]["name"] == "missing sku"
    assert got[2]["sku"] is None and got[2]["name"] == "kept" and got[2]["regularPrice"] == 2.0
    assert got[3]["sku"] is None and got[3]["name"] is None and got[3]["active"] is None and got[3]["salePrice"] is None
    assert all(got[4][c] is None for c in TRUSTED_SCHEMA.fieldNames())
    assert all(got[5][c] is None for c in TRUSTED_SCHEMA.fieldNames())
    assert got[8]["sku"] is None and got[8]["name"] == 'café "55"'


def test_filter_on_parsed_field_parses_once(spark):
    df = typed_json_scan(_lines(spark, ['{"sku": 1, "type": "Device"}'])).where(F.col("type") == "Device")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_conform_requires_every_target_column(spark):
    rows = typed_json_scan(_lines(spark, ['{"sku": 1, "new": true}']), SOURCE_SCHEMA)
    assert conform_schema(rows, TRUSTED_SCHEMA).columns == TRUSTED_SCHEMA.fieldNames()
    try:
        conform_schema(rows.drop("salePrice"), TRUSTED_SCHEMA)
    except MissingColumnError as exc:
        assert "salePrice" in str(exc)
    else:
        raise AssertionError("missing column was not reported")


def test_partition_values_round_trip(spark, scratch):
    values = [json.dumps({"sku": i, "type": t}) for i, t in enumerate([None, "", "a/b", "007", "Device ", "Device"])]
    rows = typed_json_scan(_lines(spark, values), keep=())
    path = f"{scratch}/trusted"
    write_partitioned_parquet(rows, path, ("type",))
    back = sorted((r["sku"], r["type"]) for r in read_partitioned_parquet(spark, path, TRUSTED_SCHEMA).collect())
    assert back == [(0, None), (1, None), (2, "a/b"), (3, "007"), (4, "Device "), (5, "Device")]
    # A second write without some values leaves no folder for them.
    write_partitioned_parquet(rows.where(F.col("sku") == 5), path, ("type",))
    assert [r["type"] for r in read_partitioned_parquet(spark, path, TRUSTED_SCHEMA).collect()] == ["Device"]


def test_exact_equality_filter(spark):
    values = [json.dumps({"sku": i, "source": s}) for i, s in enumerate(["bestbuy", "BestBuy", None, " bestbuy"])]
    rows = trusted_rows(_lines(spark, values))
    assert [r["sku"] for r in equality_filter(rows, "source", "bestbuy").collect()] == [0]


def test_stringify_keeps_nulls(spark):
    rows = trusted_rows(_lines(spark, ['{"sku": 7, "active": false, "regularPrice": 1.25}']))
    r = stringify_columns(rows).first()
    assert (r["sku"], r["active"], r["regularPrice"], r["name"]) == ("7", "false", "1.25", None)


def test_rebalanced_write_keeps_rows(spark, scratch):
    values = [json.dumps({"sku": i, "type": "Device" if i % 5 else "Music"}) for i in range(50)]
    rows = typed_json_scan(_lines(spark, values), keep=())
    write_partitioned_parquet(rows, f"{scratch}/t", ("type",), rebalance=True)
    back = read_partitioned_parquet(spark, f"{scratch}/t", TRUSTED_SCHEMA)
    assert sorted(r["sku"] for r in back.collect()) == list(range(50))
