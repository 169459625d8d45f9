"""Landing lines are parsed no more often than it takes to judge them."""

from __future__ import annotations

from lakepipe.operators import validation


def test_validation_parses_each_line_once(spark):
    lines = spark.createDataFrame([(1, '{"sku": 1}'), (2, '{"sku": "1"}'), (3, '{"name": "x"}'), (4, "{"), (5, " ")], "line_id long, value string")
    classified = validation.classify(lines)
    assert [r.outcome for r in classified.orderBy("line_id").collect()] == ["ok", "bad_type", "missing_sku", "malformed", "blank"]
    assert classified.columns == ["line_id", "value", "outcome"]
    plan = classified._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
