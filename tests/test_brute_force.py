"""Whole-table jobs checked against straightforward Python over the same rows."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from lakepipe.plans import crawls, detector, enrichment, trusted
from lakepipe.streaming import jobs as streaming


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _pq(tables, name):
    return pd.read_parquet(f"{tables}/{name}.parquet")


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _blank(text):
    return text is None or text.strip(" \t\r\n\f\v") == ""


def test_to_json_lines_round_trip(spark, tables):
    typed = {r["line_id"]: r.asDict() for r in trusted.typed_json_scan(spark, tables).collect()}
    for r in trusted.to_json_lines(spark, tables).collect():
        back = json.loads(r["json"])
        want = {k: v for k, v in typed[r["line_id"]].items() if k != "line_id"}
        assert back == want


def test_discover_json_table(spark, tables):
    kinds = defaultdict(set)
    for text in _pq(tables, "landing_lines")["value"]:
        obj = _obj(text)
        if obj is None:
            continue
        for k, v in obj.items():
            if v is None:
                kinds[k].add("null")
            elif isinstance(v, bool):
                kinds[k].add("boolean")
            elif isinstance(v, int):
                kinds[k].add("int")
            elif isinstance(v, float):
                kinds[k].add("float")
            elif isinstance(v, str):
                kinds[k].add("string")
            else:
                kinds[k].add("other")
    expected = {}
    for k, ks in kinds.items():
        ks = ks - {"null"}
        if not ks or ks == {"string"}:
            expected[k] = "string"
        elif ks == {"int"}:
            expected[k] = "bigint"
        elif ks <= {"int", "float"}:
            expected[k] = "double"
        elif ks == {"boolean"}:
            expected[k] = "boolean"
        else:
            expected[k] = "string"
    got = {r["column_name"]: r["data_type"] for r in crawls.discover_json_table(spark, tables).collect()}
    assert got == expected


def test_attach_and_readback(spark, tables):
    det = _pq(tables, "detector_output")
    expected = {}
    for r in det.itertuples():
        ents = [] if r.entities is None else [(e["Text"], e["Type"]) for e in r.entities
                                              if e["Score"] is not None and e["Score"] > 0.5]
        expected[r.request_id] = (r.sku, r.text, ents)
    got = {r["request_id"]: (r["sku"], r["name"], [(e["Entity"], e["Category"]) for e in r["entities"]])
           for r in detector.attach_entities(spark, tables).collect()}
    assert got == expected
    flat = detector.analytics_readback(spark, tables).collect()
    assert len(flat) == sum(max(1, len(v[2])) for v in expected.values())


def test_arrival_windows(spark, tables):
    lines = _pq(tables, "landing_lines")
    counts, skus = Counter(), defaultdict(set)
    for r in lines.itertuples():
        if _blank(r.value):
            continue
        hour = pd.Timestamp(r.written_at).floor("h")
        counts[hour] += 1
        s = _int((_obj(r.value) or {}).get("sku"))
        if s is not None:
            skus[hour].add(s)
    got = {pd.Timestamp(r["window_start"]): (r["lines"], r["skus"]) for r in streaming.landing_arrival_windows(spark, tables).collect()}
    assert got == {h: (n, len(skus[h])) for h, n in counts.items()}


def test_enrichment_job_keeps_every_row(spark, tables):
    n_lines = sum(not _blank(v) for v in _pq(tables, "landing_lines")["value"])
    out = enrichment.enrichment_job(spark, tables)
    assert out.count() == n_lines
    assert out.where("entities IS NULL").count() == 0
    assert math.isfinite(out.selectExpr("sum(size(entities))").first()[0])


def _parsed_lines(tables):
    """(line_id, run_id, record dict) for non-blank lines, non-objects as {}."""
    out = []
    for r in _pq(tables, "landing_lines").itertuples():
        if not _blank(r.value):
            out.append((r.line_id, r.run_id, _obj(r.value) or {}))
    return out


def test_enrichment_entities_follow_rule_then_text_order(spark, tables):
    rules = _pq(tables, "entity_rules")
    rules = rules[(rules.enabled) & (rules.lang.isna() | (rules.lang == "en"))].sort_values("rule_id")
    expected = Counter()
    for _, _, rec in _parsed_lines(tables):
        name = rec.get("name") if isinstance(rec.get("name"), str) else None
        sku = _int(rec.get("sku"))
        ents = []
        if name:
            for r in rules.itertuples():
                if r.score > 0.5:
                    ents += [(m.group(0), r.category) for m in re.finditer(r.pattern, name)]
        expected[(None if sku is None else str(sku), name, tuple(ents))] += 1
    got = Counter(
        (r["sku"], r["name"], tuple((e["Entity"], e["Category"]) for e in r["entities"]))
        for r in enrichment.enrichment_job(spark, tables).collect()
    )
    assert got == expected
