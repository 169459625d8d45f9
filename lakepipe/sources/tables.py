"""Access to the lake's raw tables, stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read the raw table ``name`` (``<tables_dir>/<name>.parquet``).

    With ``spread``, a table stored as fewer splits than the cluster runs
    tasks at once is redistributed round-robin, so the CPU-heavy parsing
    that follows uses every core.  A table of many files already arrives
    in enough splits and is left as it is, so at scale this never adds a
    shuffle.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if spread:
        try:
            target = spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:
            # Sessions without a SparkContext (remote clients) keep the scan as it is.
            return df
        if splits < target:
            df = df.repartition(target)
    return df
