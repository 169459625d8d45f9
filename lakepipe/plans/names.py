"""Entities of product names, detected once for each distinct name.

A name that the hosted detector has answered takes its latest answer.  Others
are detected by the rules and stored, so a later run detects only names that are
new.  What other rules found is kept apart and not used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import workspace
from ..functions.entities import analytics_entities
from ..operators import entities as ent
from ..schemas import ANALYTICS_SCHEMA
from ..sources.landing import typed_json_scan
from ..sources.tables import read_table

NAME = StructType([StructField("name", StringType())])
STORED = StructType([ANALYTICS_SCHEMA["name"], ANALYTICS_SCHEMA["entities"]])


def recorded_answers(answers: DataFrame, language: str = "en") -> DataFrame:
    """The latest successful answer for each text: its confident entities, reshaped."""
    good = answers.where((F.col("language_code") == language) & F.col("error_code").isNull() & F.col("entities").isNotNull())
    latest = good.groupBy(F.col("text").alias("name")).agg(F.max(F.struct("responded_at", "request_id", "entities"))["entities"].alias("entities"))
    return latest.select("name", analytics_entities(F.col("entities")).alias("entities"))


def enrich_names(spark: SparkSession, names: DataFrame, answers: DataFrame, rules: list[ent.EntityRule], store: str) -> tuple[DataFrame, int]:
    """(name, origin, entities) of each of the distinct ``names``, and how many of them were detected anew.

    ``origin`` is ``recorded`` for an answer of the detector and ``rules`` else.
    What the rules found is kept under ``store`` for later runs.
    """
    of_rules = hashlib.sha256(repr(rules).encode()).hexdigest()[:16]
    path = f"{store.rstrip('/')}/rules-{of_rules}"
    joined = names.join(recorded_answers(answers), "name", "left")
    joined = workspace.materialize(spark, joined, "names_with_answers")
    unanswered = joined.where("entities is null").select("name")
    known = spark.read.schema(STORED).parquet(path) if workspace.exists(spark, path) else spark.createDataFrame([], STORED)
    new = workspace.materialize(spark, unanswered.join(known, "name", "left_anti"), "new_names")
    detected = new.count()
    if detected:
        ent.enrich(new, rules, "name").write.mode("append").parquet(path)
        known = spark.read.schema(STORED).parquet(path)
    recorded = joined.where("entities is not null").select("name", F.lit("recorded").alias("origin"), "entities")
    by_rules = known.join(unanswered, "name", "left_semi").select("name", F.lit("rules").alias("origin"), "entities")
    return recorded.unionByName(by_rules), detected


def incremental_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entities of every distinct product name in landing."""
    lines = read_table(spark, tables_dir, "landing_lines").select("value")
    names = typed_json_scan(lines, NAME, keep=()).where("name != ''").distinct()
    rules = ent.load_rules(read_table(spark, tables_dir, "entity_rules"), langs=(None, "en"))
    answers = read_table(spark, tables_dir, "detector_output")
    found, _ = enrich_names(spark, names, answers, rules, f"{workspace.job_dir(spark, 'name_entities')}/names")
    return found
