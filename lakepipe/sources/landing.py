"""Landing-zone JSON lines read with a declared schema.

Landing lines are the JSON-lines files the ingest job writes, one record per
line.  Reading them with a declared schema skips inference, drops undeclared
keys and keeps the scan a narrow, shuffle-free projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.json import PARSE_OPTIONS, is_blank, parse_schema, typed_record
from ..schemas import SOURCE_SCHEMA, TRUSTED_SCHEMA


def non_blank(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that hold anything but white space."""
    return lines.where(~is_blank(F.col(value_col)))


def typed_json_scan(
    lines: DataFrame,
    schema: StructType = TRUSTED_SCHEMA,
    keep: Sequence[str] = ("line_id",),
    value_col: str = "value",
) -> DataFrame:
    """Parse every non-blank line against ``schema``, permissively.

    One row per non-blank line: the ``keep`` columns followed by the declared
    fields.  A line that is not one JSON object gives nulls; a value of the
    wrong JSON type nulls that field only.
    """
    parsed = non_blank(lines, value_col).select(
        *keep, F.col(value_col), F.from_json(F.col(value_col), parse_schema(schema), PARSE_OPTIONS).alias("_p")
    )
    # The record leaves through a generator: Catalyst does not push filters on
    # generator output below it, so a filter on a parsed field never makes the
    # JSON parse run a second time inside the Filter operator.
    return parsed.select(*keep, F.inline(F.array(typed_record(F.col("_p"), schema, F.col(value_col)))))


def source_records(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Landing lines parsed with the API's own fields (the declared ten plus ``new``)."""
    return typed_json_scan(lines, SOURCE_SCHEMA, keep)


def trusted_rows(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows of the trusted table as they read back after the ETL.

    The ETL writes the parsed lines partitioned by ``type``; a partition value
    of empty text reads back as null, every other value unchanged.
    """
    df = typed_json_scan(lines, TRUSTED_SCHEMA, keep)
    return df.withColumn("type", F.when(F.col("type") != F.lit(""), F.col("type")))


def read_landing_files(spark, path: str, schema: StructType = TRUSTED_SCHEMA) -> DataFrame:
    """Read a landing folder of JSON-lines files as text and parse each line.

    Reading as text keeps blank lines visible (so they can be dropped) and
    routes every line through the same strict parser as the table readers.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(path)
    )
    return typed_json_scan(lines, schema, keep=())
