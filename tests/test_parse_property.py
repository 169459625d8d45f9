"""The declared-schema parse agrees with a plain-Python statement of its rules."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakepipe.schemas import TRUSTED_SCHEMA
from lakepipe.sources.landing import typed_json_scan

KINDS = {"sku": "int", "productId": "int", "name": "str", "source": "str", "type": "str", "active": "bool",
         "lowPriceGuarantee": "bool", "activeUpdateDate": "str", "regularPrice": "num", "salePrice": "num"}

values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=8),
    st.sampled_from(["12", "1.5", "true", "", " x ", "café", '55"']),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
records = st.dictionaries(st.sampled_from(list(KINDS) + ["new", "extra", "SKU"]), values, max_size=12)


def expected_row(text):
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = {}
    out = []
    for field, kind in KINDS.items():
        v = obj.get(field)
        if kind == "int":
            v = v if isinstance(v, int) and not isinstance(v, bool) else None
        elif kind == "num":
            v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        elif kind == "bool":
            v = v if isinstance(v, bool) else None
        else:
            v = v if isinstance(v, str) else None
        out.append(v)
    return tuple(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(records, st.sampled_from(["whole", "truncated", "array"])), min_size=1, max_size=40))
def test_parse_matches_python(spark, batch):
    lines = []
    for i, (rec, shape) in enumerate(batch):
        text = json.dumps(rec, ensure_ascii=(i % 2 == 0))
        if shape == "truncated":  # deliberately cut short, for the test
            text = text[: max(1, len(text) // 2)]
        elif shape == "array":
            text = json.dumps([rec])
        lines.append((i, text))
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r["line_id"]: tuple(r[f] for f in KINDS) for r in typed_json_scan(df, TRUSTED_SCHEMA).collect()}
    for i, text in lines:
        if text.strip() == "":
            assert i not in got
            continue
        exp = expected_row(text)
        assert got[i] == exp, (text, got[i], exp)
