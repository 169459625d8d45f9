"""The raw API responses as a table with their full nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..functions.json import is_json_object
from ..operators import nested_schema
from ..schemas import LANDING_DATABASE
from ..sources import catalog
from ..sources.tables import read_table

RESPONSES_TABLE = "api_responses"


def register_responses(spark: SparkSession, bodies: DataFrame, path: str) -> nested_schema.Node:
    """Land the JSON objects among ``bodies`` (column ``body``) as JSON lines in ``path`` and register them with their nested types.

    Keys that differ only by case become one column, named as most values
    are; the landed lines keep their keys, so values under another spelling
    read back as null.  Without any object no table is registered.
    """
    workspace.ship_package(spark)
    schema = nested_schema.schema_tree(nested_schema.path_kinds(bodies, "body"))
    # Line breaks can only stand between the parts of a JSON text, where a blank does as well.
    bodies.where(is_json_object(F.col("body"))).select(F.translate("body", "\r\n", "  ").alias("value")).write.text(path)
    columns = nested_schema.columns(schema)
    if columns:
        catalog.publish_table(spark, LANDING_DATABASE, RESPONSES_TABLE, path, columns)
    return schema


def nested_schema_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path of the successful API responses with its type and how many values it has; registers a table for them."""
    bodies = read_table(spark, tables_dir, "api_pages").where("status_code = 200").select("body")
    schema = register_responses(spark, bodies, f"{workspace.job_dir(spark, 'responses')}/landing/api_responses")
    return spark.createDataFrame(nested_schema.paths(schema), "path string, data_type string, present long")
