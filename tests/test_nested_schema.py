"""Nested schema discovery against a plain recursive version, and the table it registers."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakepipe.operators import nested_schema
from lakepipe.plans import responses
from lakepipe.sources import catalog

KEYS = st.sampled_from(["a", "b", "A", "long key"])
LEAVES = st.none() | st.booleans() | st.integers(-(2**64), 2**64) | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=3)
VALUES = st.recursive(LEAVES, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(KEYS, inner, max_size=3), max_leaves=12)


def plain_schema(values: list, path: str = "") -> dict[str, tuple[str, int]]:
    """The rows below ``path``, whose values that are not null are ``values``: all objects, or all arrays."""
    below: dict[str, list] = {}
    for value in values:
        pairs = value.items() if isinstance(value, dict) else [(None, v) for v in value]
        for key, v in pairs:
            below.setdefault(path + "[]" if key is None else f"{path}.{key}".lstrip("."), []).append(v)
    rows = {}
    for place, found in below.items():
        found = [v for v in found if v is not None]
        types = {type(v) for v in found}
        if types == {int} and all(-(2**63) <= v < 2**63 for v in found):
            name = "bigint"
        elif types and types <= {int, float}:
            name = "double"
        else:
            name = {bool: "boolean", dict: "struct", list: "array"}.get(types.pop(), "string") if len(types) == 1 else "string"
        rows[place] = (name, len(found))
        if name in ("struct", "array"):
            rows |= plain_schema(found, place)
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dictionaries(KEYS, VALUES, max_size=4), max_size=6))
def test_equals_plain_recursion(spark, documents):
    texts = [(json.dumps(d),) for d in documents] + [(None,), ("",), ("[1]",), ('{"a": NaN}',), ('{"a": 1} x',), ('{"a"',)]
    kinds = nested_schema.path_kinds(spark.createDataFrame(texts, "body string").repartition(3), "body")
    found = nested_schema.paths(nested_schema.schema_tree(kinds))
    assert {path: (name, present) for path, name, present in found} == plain_schema(documents)
    assert len({path for path, _, _ in found}) == len(found)


def test_registers_a_nested_table(spark, scratch):
    bodies = ['{"total": 1,\n "items": [{"id": 1, "tags": ["x"]}, {"id": 2.5}]}', '{"Total": 2, "items": [], "none": {}}', "broken {"]
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    responses.register_responses(spark, frame, f"{scratch}/first")
    table = catalog.catalog_table_scan(spark, responses.LANDING_DATABASE, responses.RESPONSES_TABLE)
    assert sorted(c.lower() for c in table.columns) == ["items", "none", "total"]
    ids = table.selectExpr("explode(items) AS item").selectExpr("item.id", "item.tags").collect()
    assert sorted((r.id, r.tags) for r in ids) == [(1.0, ["x"]), (2.5, None)]
    assert table.count() == 2
    # A later discovery brings the table up to date.
    responses.register_responses(spark, spark.createDataFrame([('{"total": "many"}',)], "body string"), f"{scratch}/second")
    table = catalog.catalog_table_scan(spark, responses.LANDING_DATABASE, responses.RESPONSES_TABLE)
    assert [tuple(r) for r in table.collect()] == [("many",)]


def test_empty_table(spark, scratch):
    schema = responses.register_responses(spark, spark.createDataFrame([], "body string"), f"{scratch}/none")
    assert nested_schema.paths(schema) == []
