"""Inputs that are rare in practice but must not lose or alter data."""

from __future__ import annotations

import json
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from lakepipe.functions.json import is_json_object
from lakepipe.operators.entities import EntityRule, detect_entities
from lakepipe.operators.graph import jaccard_links
from lakepipe.operators.validation import classify
from lakepipe.plans.enrichment import enrich_query
from lakepipe.plans.trusted import compact_partitions
from lakepipe.sources import catalog, paged_api
from lakepipe.sources.landing import typed_json_scan
from lakepipe.sources.parquet import write_partitioned_parquet


def test_similar_sets_of_all_sizes_are_linked(spark):
    draw = random.Random(1)
    sets = []
    for size in range(15, 21):
        tokens = [f"{size}-{k}" for k in range(size)]
        sets += [tokens, [*tokens, "more"], tokens[1:], [*tokens, "more", "most"], draw.sample(tokens, size - 2)]
    table = spark.createDataFrame(list(enumerate(sets)), "id long, tokens array<string>")
    similar = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if 10 * len(set(sets[a]) & set(sets[b])) >= 9 * len(set(sets[a]) | set(sets[b]))}
    assert {tuple(r) for r in jaccard_links(table, 0.9).select("u", "v").collect()} == similar


LINES = {
    '{"sku":5}{"sku":6}': False,
    '{"sku":5} rest': False,
    '{"sku":5},{"sku":6}': False,
    '{"sku":5}]': False,
    '{"sku":5}}': False,
    '"{a"': False,
    '[{"sku":5}]': False,
    '{"sku":5,"sku":5}': True,
    ' {"sku":5,"name":"a } b"} ': True,
    '{"sku":5,"extra":{"a":[{"b":1}]}}': True,
}


def test_scan_and_validation_agree_on_what_is_one_object(spark):
    lines = spark.createDataFrame([(k, v) for k, v in enumerate(LINES)], "line_id long, value string")
    assert [r[0] for r in lines.orderBy("line_id").select(is_json_object(F.col("value"))).collect()] == list(LINES.values())
    assert [r.sku for r in typed_json_scan(lines).orderBy("line_id").collect()] == [5 if ok else None for ok in LINES.values()]
    assert [r.outcome for r in classify(lines).orderBy("line_id").collect()] == ["ok" if ok else "malformed" for ok in LINES.values()]


def test_offsets_of_very_many_matches(spark):
    rule = EntityRule(1, None, "C", "a+", 0.9)
    text = "é𝒳 aa b " * 5000
    found = spark.createDataFrame([(text,), ("aab",), ("",)], "t string").select(detect_entities(F.col("t"), [rule])).collect()
    assert [(m.begin, m.end) for m in found[0][0]] == [m.span() for m in re.finditer("a+", text)]
    assert [(m.begin, m.end) for m in found[1][0]] == [(0, 2)] and found[2][0] == []


def test_compaction_writes_the_planned_files(spark, tmp_path):
    path = str(tmp_path / "products")
    rows = spark.range(4000).select(F.col("id").alias("sku"), F.sha2(F.col("id").cast("string"), 256).alias("name"), F.when(F.col("id") % 40 == 0, "Hard/Soft").otherwise("Device").alias("type"))
    schema = rows.schema
    write_partitioned_parquet(rows.repartition(12), path, ("type",))
    catalog.register_table(spark, "compaction_test", "products", path, schema, ("type",))
    sizes = {d.name: sum(f.stat().st_size for f in d.glob("*.parquet")) for d in (tmp_path / "products").glob("type=*")}
    planned = {name: math.ceil(size / 20_000) for name, size in sizes.items()}
    compact_partitions(spark, "compaction_test", "products", path, schema, target_bytes=20_000)
    table = spark.table("compaction_test.products")
    files = {r.type: r["count"] for r in table.select("type", F.input_file_name()).distinct().groupBy("type").count().collect()}
    assert planned["type=Device"] > 4
    assert files == {"Device": planned["type=Device"], "Hard/Soft": planned["type=Hard%2FSoft"]}
    assert table.select("sku", "type").exceptAll(rows.select("sku", "type")).isEmpty() and table.count() == 4000


def test_fetch_errors_do_not_tell_the_key():
    """The key is made up for the test."""
    with pytest.raises(ValueError) as error:
        paged_api.fetch_page({"url": "localhost/items?x=1", "fields": "sku, name", "apiKey": "made-up-key", "maxAttempts": "1"}, 1)
    assert "made-up-key" not in str(error.value) and error.value.__cause__ is None


def test_any_query_can_be_enriched(spark):
    rule = EntityRule(1, None, "BRAND", "Acme", 0.9)
    found = enrich_query(spark, "SELECT 7 AS id, 1.5 AS price, 'An Acme saw' AS label UNION ALL SELECT 8, 2.5, NULL", [rule]).collect()
    by_id = {r.id: r for r in found}
    assert by_id["7"].price == "1.5" and [e["Entity"] for e in by_id["7"].entities] == ["Acme"] and by_id["8"].entities == []
