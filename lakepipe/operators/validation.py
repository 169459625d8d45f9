"""Line-level validation of landing records against the declared schema.

Each line gets the first reason that applies: 'blank', 'malformed' (not one
JSON object), 'bad_type' (a declared key holds a JSON value of another
kind; null always fits, a quoted number does not), 'missing_sku', else
'ok'.  Kinds are read from one VARIANT parse of the declared keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.json import is_blank, is_json_object, parse_variants, variant_kind_fits
from ..schemas import TRUSTED_SCHEMA


def line_outcome(value: Column, v: Column, schema: StructType = TRUSTED_SCHEMA, key: str = "sku") -> Column:
    """The validation outcome of one landing line, ``v`` being its ``parse_variants``."""
    fits = None
    for f in schema.fields:
        ok = variant_kind_fits(v[f.name], f.dataType)
        fits = ok if fits is None else fits & ok
    missing_key = v[key].isNull() | (F.schema_of_variant(v[key]) == F.lit("VOID"))
    return (
        F.when(is_blank(value), F.lit("blank"))
        .when(~is_json_object(value), F.lit("malformed"))
        .when(~fits, F.lit("bad_type"))
        .when(missing_key, F.lit("missing_sku"))
        .otherwise(F.lit("ok"))
    )


def classify(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``lines`` with an ``outcome`` column."""
    # Every field is looked at several times.  A generator's output is never
    # replaced by its expression, so each line is parsed once.
    parsed = lines.select("*", F.explode(F.array(parse_variants(F.col(value_col), TRUSTED_SCHEMA))).alias("_fields"))
    return parsed.withColumn("outcome", line_outcome(F.col(value_col), F.col("_fields"))).drop("_fields")


def outcome_counts(lines: DataFrame) -> DataFrame:
    """Lines per run and validation outcome."""
    return classify(lines).groupBy("run_id", "outcome").agg(F.count(F.lit(1)).alias("lines"))
