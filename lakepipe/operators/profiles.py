"""Profiles and audits of product rows: counts per partition, source spellings, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ..functions.json import PARSE_OPTIONS, is_blank, is_json_object, parse_schema, parse_variants, typed_record
from ..schemas import TRUSTED_COLUMNS, TRUSTED_SCHEMA


def partition_row_counts(rows: DataFrame, partition_col: str = "type") -> DataFrame:
    """Rows, distinct skus and the regular-price range per partition value.

    A plain grouped aggregate: partial aggregation runs before the shuffle,
    so a partition value that holds most rows costs one row per task.
    """
    return rows.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sku").alias("skus"),
        F.min("regularPrice").alias("min_price"),
        F.max("regularPrice").alias("max_price"),
    )


def source_value_audit(rows: DataFrame, column: str = "source") -> DataFrame:
    """Exact values of ``column`` with their trimmed, lower-cased form.

    ``variants`` counts the exact spellings that share a normalized form,
    i.e. the values an exact-match filter would treat as different.
    """
    per_value = rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    per_value = per_value.withColumn("normalized", F.lower(F.trim(F.col(column))))
    # One row per distinct value reaches the window, so its partitions stay small.
    same_form = Window.partitionBy("normalized")
    return per_value.select(
        column, "normalized", "rows", F.count(F.lit(1)).over(same_form).alias("variants")
    )


def exact_dedupe(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct record over ``columns`` (nulls equal), with its count ``n``."""
    columns = columns or TRUSTED_COLUMNS
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def late_files(lines: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Landing files written long after the first write of their run.

    Per (run, file): first and last write, lines, and the delay of the file's
    first write behind the run's first write.  Files delayed by more than
    ``late_after_hours`` are returned.
    """
    per_file = lines.groupBy("run_id", "file_path").agg(
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.count(F.lit(1)).alias("lines"),
    )
    per_run = lines.groupBy("run_id").agg(F.min("written_at").alias("run_first_written"))
    delay = F.timestamp_diff("MICROSECOND", F.col("run_first_written"), F.col("first_written")) / F.lit(3.6e9)
    return per_file.join(per_run, "run_id").select(
        "run_id", "file_path", "first_written", "last_written", "lines", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > F.lit(late_after_hours))


def column_profile(lines: DataFrame, schema: StructType = TRUSTED_SCHEMA) -> DataFrame:
    """How each run's lines fill the declared fields: one row per (run_id, column_name).

    ``filled`` counts lines whose field holds a value of its JSON type and
    ``mistyped`` those with another value that is not null; lines that are not
    one JSON object are neither.  Distinct values are exact: equal values are
    first combined within tasks, so a value that most lines share costs one
    row per task.
    """
    value = F.col("value")
    parsed = lines.where(~is_blank(value)).select(
        "run_id", "value", F.from_json(value, parse_schema(schema), PARSE_OPTIONS).alias("p"), parse_variants(value, schema).alias("v")
    ).select("run_id", "value", "v", typed_record(F.col("p"), schema, value).alias("r"))

    def cell(field):
        typed, raw = F.col("r")[field.name], F.col("v")[field.name]
        other = typed.isNull() & raw.isNotNull() & (F.schema_of_variant(raw) != "VOID")
        # Adding zero makes -0.0 the same text as 0.0.
        number = isinstance(field.dataType, DoubleType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (typed + F.lit(0.0) if number else typed).cast("string").alias("text"),
            F.when(other, is_json_object(value)).otherwise(False).cast("long").alias("mistyped"),
        )

    cells = parsed.select("run_id", F.inline(F.array(*(cell(f) for f in schema.fields))))
    per_value = cells.groupBy("run_id", "column_name", "text").agg(F.count("*").alias("n"), F.sum("mistyped").alias("mistyped"))
    return per_value.groupBy("run_id", "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.sum("mistyped").alias("mistyped"),
        F.count("text").alias("distinct_values"),
    )


def beside_run_before(profile: DataFrame, runs: DataFrame) -> DataFrame:
    """``column_profile`` with each column's filled share in its run and in the landed run before.

    Runs follow each other by start time, unknown ones first, then by id.
    """
    in_order = Window.partitionBy("column_name").orderBy(F.col("started_at").asc_nulls_first(), "run_id")
    dated = profile.join(runs.select("run_id", "started_at"), "run_id", "left")
    dated = dated.withColumn("filled_share", F.col("filled") / F.col("rows"))
    return dated.withColumn("previous_share", F.lag("filled_share").over(in_order)).drop("started_at")
