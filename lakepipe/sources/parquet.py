"""Partitioned Parquet tables: the trusted zone's storage format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ("type",),
    compression: str = "gzip",
    rebalance: bool = False,
) -> None:
    """Replace the whole table at ``path`` with ``df``, one folder per partition value.

    This is a static overwrite: partition values missing from ``df`` lose
    their folder.  It is not atomic; jobs that need readers to see the old or
    the new table write a new version folder and switch the catalog to it.
    By default no shuffle is added: every task writes one file per partition
    value it holds, so a hot partition value never lands on a single task,
    at the price of many files (``small_file_compaction`` merges them).  With
    ``rebalance`` the rows are shuffled by the partition columns first and
    adaptive execution splits large values into advisory-sized files.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", compression)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema, in schema order.

    Passing the schema keeps partition values such as ``007`` as text and
    makes an empty table readable.
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
