"""JSON-lines outputs written as immutable versions.

Each write goes to a new version folder under the table's root; the table
is switched to it only after the write has completed, so an output is
replaced as a whole.  Null fields are written as null, not omitted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import workspace


def write_json_version(df: DataFrame, table_root: str, version: str | None = None) -> str:
    """Write ``df`` as JSON lines into a version folder, a fresh one by default; return its path.

    A named ``version`` that was written completely before stays as it is.
    """
    path = f"{table_root.rstrip('/')}/version={version or uuid.uuid4().hex}"
    if version is None or not workspace.exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("errorifexists" if version is None else "overwrite").option("ignoreNullFields", "false").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def read_json_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines of a JSON-lines folder, one row per line (``value``)."""
    return spark.read.text(path)
