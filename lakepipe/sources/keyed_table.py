"""Tables with one row per key, of which a merge rewrites only the parts that change.

Rows are dealt to buckets by their key's hash, and each bucket is a partition of
the registered table with a folder of its own.  A merge writes the buckets in
which a row changes to new folders and then points their partitions there, so
other buckets' files stay, and a reader finds each bucket as it was or as it is
now.  Merging the same rows again changes nothing.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import workspace
from . import catalog as cat

#: Rows of a bucket when its table is made; it may grow to many times that.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 8
_BUCKETS = "lakepipe.buckets"


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def create_keyed_table(spark: SparkSession, database: str, table: str, schema: StructType, rows: int) -> None:
    """Register an empty table in place of any earlier one, with buckets for about ``rows`` rows."""
    cat.ensure_database(spark, database)
    columns = [(f.name, f.dataType.simpleString(), False) for f in schema.fields] + [("bucket", "int", True)]
    location = workspace.job_dir(spark, f"{table}_buckets")
    cat.replace_table(spark, database, table, cat.table_ddl(columns, "parquet", location))
    buckets = max(LEAST_BUCKETS, math.ceil(rows / BUCKET_ROWS))
    cat.set_table_properties(spark, database, table, {_BUCKETS: str(buckets)})


def latest_by_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row of each non-null key that is greatest by the columns ``order``, null lowest."""
    rest = [c for c in rows.columns if c != key and c not in order]
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("best"))
    return best.select(*(F.col(c) if c == key else F.col(f"best.{c}").alias(c) for c in rows.columns))


def merge_latest(spark: SparkSession, database: str, table: str, rows: DataFrame, key: str, order: Sequence[str]) -> list[int]:
    """Put ``rows`` into the table where they are newer by ``order`` than the key's row there; returns the rewritten buckets."""
    name = cat.qualified(database, table)
    buckets = int(cat.table_properties(spark, database, table)[_BUCKETS])
    stored = spark.table(name)
    data = [c for c in stored.columns if c != "bucket"]
    latest = latest_by_key(rows.select(*data), key, order).withColumn("bucket", _bucket(key, buckets))
    known = stored.select(F.col(key).alias("known_key"), F.struct(*order).alias("known_order"), F.col("bucket").alias("known_bucket"))
    same = (F.col("bucket") == F.col("known_bucket")) & (F.col(key) == F.col("known_key"))
    # Structs compare with null lowest.
    newer = F.col("known_key").isNull() | (F.struct(*order) > F.col("known_order"))
    changes = workspace.materialize(spark, latest.join(known, same, "left").where(newer).select(*data, "bucket"), f"{table}_changes")
    touched = sorted(row[0] for row in changes.select("bucket").distinct().collect())
    if not touched:
        return []
    kept = stored.where(F.col("bucket").isin(touched)).join(changes.select("bucket", key), ["bucket", key], "left_anti")
    path = f"{cat.table_location(spark, database, table)}/change={uuid.uuid4().hex}"
    kept.select(*data, "bucket").unionByName(changes).repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(path)
    for bucket in touched:
        where = f"LOCATION {cat.sql_string(f'{path}/bucket={bucket}')}"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (bucket = {bucket}) {where}")
        spark.sql(f"ALTER TABLE {name} PARTITION (bucket = {bucket}) SET {where}")
    spark.catalog.refreshTable(f"{database}.{table}")
    return touched
