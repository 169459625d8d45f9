"""Entity rules, confidence filtering, reshaping and the analytics records."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lakepipe.operators import entities as ent
from lakepipe.plans.names import enrich_names
from lakepipe.functions.entities import analytics_entities, confident, entity_pairs
from lakepipe.operators.entities import EntityRule, detect_entities, load_rules
from lakepipe.plans.detector import analytics_records
from lakepipe.schemas import ANALYTICS_SCHEMA
from lakepipe.sources.json_lines import read_json, write_json_version
from lakepipe.sources.tables import read_table

ENT = "array<struct<Text:string,Type:string,Score:double,BeginOffset:int,EndOffset:int>>"


def test_rules_match_python_regex_on_documents(spark, small_tables):
    rules = load_rules(read_table(spark, small_tables, "entity_rules"))
    docs = read_table(spark, small_tables, "documents").select("doc_id", "lang", "text")
    got = {
        (r["doc_id"], r["m"]["rule_id"], r["m"]["begin"], r["m"]["end"], r["m"]["text"])
        for r in docs.select("doc_id", F.explode(detect_entities(F.col("text"), rules, F.col("lang"))).alias("m")).collect()
    }
    expected = set()
    for d in docs.collect():
        for rule in rules:
            if d["text"] and (rule.lang is None or rule.lang == d["lang"]):
                for m in re.finditer(rule.pattern, d["text"]):
                    expected.add((d["doc_id"], rule.rule_id, m.start(), m.end(), m.group(0)))
    assert got == expected


def test_offsets_count_code_points_and_rule_order(spark):
    rules = [EntityRule(2, None, "B", r"x+", 0.9), EntityRule(1, None, "A", r"(?i)é\w", 0.6)]
    df = spark.createDataFrame([("💡x É1 xx",), ("",), (None,)], "t string")
    out = [r[0] for r in df.select(detect_entities(F.col("t"), rules)).collect()]
    assert [(m["rule_id"], m["begin"], m["end"], m["text"]) for m in out[0]] == [(2, 1, 2, "x"), (2, 6, 8, "xx"), (1, 3, 5, "É1")]
    assert out[1] == [] and out[2] == []


def test_threshold_is_strict_and_repeats_stay(spark):
    ents = [("a", "T", 0.49, 0, 1), ("b", "T", 0.5, 0, 1), ("c", "T", 0.51, 0, 1), ("c", "T", 0.51, 0, 1), ("d", "T", None, 0, 1)]
    df = spark.createDataFrame([(ents,), (None,), ([],)], f"e {ENT}")
    out = [r[0] for r in df.select(analytics_entities(F.col("e"))).collect()]
    assert [(x["Entity"], x["Category"]) for x in out[0]] == [("c", "T"), ("c", "T")]
    assert out[1] == [] and out[2] == []
    assert [len(r[0]) for r in df.select(confident(F.col("e"))).collect()] == [2, 0, 0]


def test_pairs_are_distinct_and_ordered(spark):
    ents = [("b", "T", 0.9, 0, 1), ("a", "T", 0.9, 0, 1), ("a", "T", 0.9, 0, 1), ("a", "S", 0.9, 0, 1)]
    df = spark.createDataFrame([(ents,)], f"e {ENT}")
    pairs = df.select(F.explode(entity_pairs(F.col("e"))).alias("p")).collect()
    got = sorted(((p["p"]["a"]["t"], p["p"]["a"]["x"]), (p["p"]["b"]["t"], p["p"]["b"]["x"])) for p in pairs)
    assert got == [(("S", "a"), ("T", "a")), (("S", "a"), ("T", "b")), (("T", "a"), ("T", "b"))]


def test_analytics_json_round_trip(spark, scratch):
    # Made-up detector answers with awkward text.
    ents = [("Ünïcode \"q\"", "ORG", 0.9, 0, 1)]
    detector = spark.createDataFrame(
        [(1, None, 'name "quoted" ☃', ents), (2, "7", None, None)],
        f"request_id long, sku string, text string, entities {ENT}",
    )
    records = analytics_records(detector, keep_request_id=False)
    path = write_json_version(records, f"{scratch}/analytics")
    raw = [r[0] for r in spark.read.text(path).collect()]
    assert any('"sku":null' in line for line in raw)
    back = sorted(read_json(spark, path, ANALYTICS_SCHEMA).collect(), key=lambda r: r["sku"] or "")
    assert back[0]["sku"] is None and back[0]["name"] == 'name "quoted" ☃'
    assert [(e["Entity"], e["Category"]) for e in back[0]["entities"]] == [('Ünïcode "q"', "ORG")]
    assert back[1]["entities"] == [] and back[1]["name"] is None


def test_texts_without_a_match_are_scanned_once(spark):
    rules = [ent.EntityRule(1, None, "COLOUR", r"(?i)\bred\b", 0.9), ent.EntityRule(2, None, "SIZE", "[0-9]+ ft", 0.4)]
    texts = [None, "", " ", "redder", "Red", "é𝒳 red, RED 12 ft", "Red"]
    frame = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "id long, t string")
    found = frame.select("id", ent.detect_entities(F.col("t"), rules).alias("found"))
    rows = [[(m.rule_id, m.begin, m.end, m.text) for m in r.found] for r in found.orderBy("id").collect()]
    assert rows == [[], [], [], [], [(1, 0, 3, "Red")], [(1, 3, 6, "red"), (1, 8, 11, "RED"), (2, 12, 17, "12 ft")], [(1, 0, 3, "Red")]]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == len(rules)


def test_requests_without_text_have_no_entities(spark):
    # Made-up answers that name entities though nothing was asked.
    answers = [(1, None), (2, ""), (3, " ")]
    detector = spark.createDataFrame([(k, "1", text, [("A", "T", 0.9, 0, 1)]) for k, text in answers], f"request_id long, sku string, text string, entities {ENT}")
    found = {r["request_id"]: len(r["entities"]) for r in analytics_records(detector, need_text=True).collect()}
    assert found == {1: 0, 2: 0, 3: 1}


def test_names_are_detected_once(spark, scratch):
    """Made-up names: recorded answers win, others are detected by rules in the first run only."""
    rule = ent.EntityRule(1, None, "BRAND", "acme|bolt", 0.9)
    answers = [
        (1, "acme tv", "en", 1, None, [("tv", "THING", 0.6, 0, 1), ("x", "T", 0.5, 0, 1)]),
        (2, "acme tv", "en", 0, None, []),
        (3, "acme fan", "en", 5, "Throttled", None),
        (4, "acme fan", "de", 5, None, [("fan", "T", 0.9, 0, 1)]),
    ]
    answers = spark.createDataFrame(answers, f"request_id long, text string, language_code string, responded_at int, error_code string, entities {ENT}")

    def run(*names):
        frame = spark.createDataFrame([(n,) for n in names], "name string")
        found, detected = enrich_names(spark, frame, answers, [rule], f"{scratch}/names")
        return {r["name"]: (r["origin"], [tuple(e) for e in r["entities"]]) for r in found.collect()}, detected

    expected = {"acme tv": ("recorded", [("tv", "THING")]), "acme fan": ("rules", [("acme", "BRAND")]), "Acme": ("rules", [])}
    assert run(*expected) == (expected, 2)
    assert run(*expected) == (expected, 0)
    more = {"bolt acme bolt": ("rules", [("bolt", "BRAND"), ("acme", "BRAND"), ("bolt", "BRAND")])}
    assert run("acme fan", *more) == ({"acme fan": expected["acme fan"], **more}, 1)
