"""The declared-schema parser on nested records, against a plain recursive version."""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructType, TimestampNTZType
from lakepipe.sources.landing import typed_json_scan

INNER = StructType().add("b", BooleanType()).add("xs", ArrayType(StringType()))
ELEMENT = StructType().add("n", IntegerType()).add("d", DoubleType()).add("s", StringType()).add("at", TimestampNTZType()).add("ns", ArrayType(LongType()))
SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("t", StringType())
    .add("o", StructType().add("a", LongType()).add("s", StringType()).add("inner", INNER))
    .add("list", ArrayType(ELEMENT))
    .add("names", ArrayType(StringType()))
)
MISFIT = object()


def convert(value, dtype):
    """The typed value; ``MISFIT`` if the JSON value is of another kind."""
    if value is None:
        return None
    if isinstance(dtype, (LongType, IntegerType)):
        return value if type(value) is int else MISFIT
    if isinstance(dtype, DoubleType):
        return float(value) if type(value) in (int, float) else MISFIT
    if isinstance(dtype, BooleanType):
        return value if type(value) is bool else MISFIT
    if isinstance(dtype, StringType):
        return value if type(value) is str else None
    if isinstance(dtype, TimestampNTZType):
        try:
            return datetime.fromisoformat(value) if type(value) is str else None
        except ValueError:
            return None
    if isinstance(dtype, ArrayType):
        if type(value) is not list:
            return MISFIT
        found = [convert(v, dtype.elementType) for v in value]
        return MISFIT if any(v is MISFIT for v in found) else found
    if type(value) is not dict:
        return MISFIT
    found = {f.name: convert(value.get(f.name), f.dataType) for f in dtype.fields}
    return {k: None if v is MISFIT else v for k, v in found.items()}


def plain(value):
    if hasattr(value, "asDict"):
        return {k: plain(v) for k, v in value.asDict().items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


def make(draw: random.Random, dtype):
    """A made-up JSON value, mostly of the declared kind."""
    if draw.random() < 0.12:
        return draw.choice((None, 5, -2.5, "text", "7", True, [], {}, [1], {"a": 1}))
    if isinstance(dtype, StructType):
        return {f.name if draw.random() < 0.95 else f.name.upper(): make(draw, f.dataType) for f in dtype.fields if draw.random() < 0.9}
    if isinstance(dtype, ArrayType):
        return [make(draw, dtype.elementType) for _ in range(draw.randint(0, 3))]
    texts = {StringType: ["", 'a "b"\n', "ü"], TimestampNTZType: ["2026-01-02T03:04:05.678901", "2026-13-01T00:00:00", "soon"], BooleanType: [True, False], DoubleType: [0.1, 1e300, 3]}
    return draw.choice(texts.get(type(dtype), [1, -7, 0]))


def test_nested_records_parse_like_a_recursive_version(spark):
    draw = random.Random(8)
    values = [make(draw, SCHEMA) for _ in range(1500)]
    lines = [(k, json.dumps(v)) for k, v in enumerate(values)] + [(-1, '{"id": 5, "list": [{"n": 1}'), (-2, '{"id": 5} x')]
    nulls = dict.fromkeys(SCHEMA.names)
    found = {r["line"]: plain(r) for r in typed_json_scan(spark.createDataFrame(lines, "line long, value string"), SCHEMA, keep=("line",)).collect()}
    for k, value in enumerate(values):
        expected = convert(value, SCHEMA)
        assert found[k] == {"line": k, **(nulls if expected in (MISFIT, None) else expected)}, lines[k]
    assert found[-1] == {"line": -1, **nulls} and found[-2] == {"line": -2, **nulls}
