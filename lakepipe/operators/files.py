"""Crawls of the lake's object listings and of the registered column lists.

These are the data side of a schema crawler: which files are data, which
partitions exist, which disappeared, how file sizes are spread, and how the
registered columns drift between crawls.  All are grouped aggregates or
equi-joins; per-crawl facts are small and joined back by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import HIVE_NULL_PARTITION, first_partition_segment, is_decoy, partition_value

SMALL_FILE_BYTES = 1_000_000


def data_files(files: DataFrame) -> DataFrame:
    """Files that are not job markers or checksum files."""
    return files.where(~is_decoy(F.col("path")))


def partitions_with_data(files: DataFrame, table_prefix: str = "trusted/products", column: str = "type") -> DataFrame:
    """Per crawl and partition value: data files directly in the folder, and their bytes."""
    value = partition_value(F.col("path"), table_prefix, column, direct_only=True)
    f = data_files(files).select("crawl_id", "size_bytes", value.alias("_v")).where(F.col("_v").isNotNull())
    return f.groupBy("crawl_id", "_v").agg(
        F.count(F.lit(1)).alias("data_files"), F.sum("size_bytes").alias("bytes")
    ).select(
        "crawl_id",
        F.when(F.col("_v") != HIVE_NULL_PARTITION, F.col("_v")).alias(column),
        "data_files",
        "bytes",
    )


def partition_status(files: DataFrame, zone: str = "trusted", table_prefix: str = "trusted/products",
                     column: str = "type") -> DataFrame:
    """For each crawl, every partition value seen so far: 'active' or 'deprecated'.

    Crawls are numbered in listing order; each value is expanded over the
    crawls from its first sighting on with ``sequence`` and joined to the
    crawls by number, an equi-join instead of a cross product.
    """
    zf = files.where(F.col("zone") == zone)
    crawls = zf.groupBy("crawl_id").agg(F.min("listed_at").alias("listed_at"))
    numbered = crawls.withColumn("n", F.row_number().over(Window.orderBy("listed_at", "crawl_id")))
    value = partition_value(F.col("path"), table_prefix, column, direct_only=False)
    seen = data_files(zf).select("crawl_id", value.alias("value")).where(F.col("value").isNotNull()).distinct()
    seen = seen.join(numbered.select("crawl_id", "n"), "crawl_id")
    last = numbered.agg(F.max("n")).first()[0] or 0
    first_seen = seen.groupBy("value").agg(F.min("n").alias("first_n"))
    expanded = first_seen.select("value", F.explode(F.sequence(F.col("first_n"), F.lit(last))).alias("n"))
    with_crawl = expanded.join(numbered.select("crawl_id", "n"), "n")
    return with_crawl.join(seen.select("crawl_id", "value", F.lit(True).alias("_seen")), ["crawl_id", "value"], "left").select(
        "crawl_id",
        F.col("value").alias("type_value"),
        F.when(F.col("_seen"), F.lit("active")).otherwise(F.lit("deprecated")).alias("status"),
    )


def inventory(files: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per crawl, zone and partition segment: file count and size profile."""
    f = data_files(files).withColumn("partition", first_partition_segment(F.col("path")))
    return f.groupBy("crawl_id", "zone", "partition").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("size_bytes").alias("min_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        F.count(F.when(F.col("size_bytes") < small_bytes, 1)).alias("small_files"),
    )


def column_drift(columns: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between consecutive crawls of a table."""
    cols = columns.select("crawl_id", "crawled_at", "database_name", "table_name", "column_name", "data_type").dropDuplicates(
        ["crawl_id", "column_name"]
    )
    crawls = cols.select("database_name", "table_name", "crawl_id", "crawled_at").distinct()
    w = Window.partitionBy("database_name", "table_name").orderBy("crawled_at", "crawl_id")
    pairs = crawls.withColumn("prev_crawl_id", F.lag("crawl_id").over(w)).where(F.col("prev_crawl_id").isNotNull())
    cur = cols.join(pairs.select("crawl_id", "prev_crawl_id"), "crawl_id").select(
        "crawl_id", "prev_crawl_id", "database_name", "table_name", "column_name", F.col("data_type").alias("new_type")
    )
    prev = cols.join(pairs.select(F.col("prev_crawl_id").alias("crawl_id"), F.col("crawl_id").alias("_next"),
                                  "database_name", "table_name"), ["crawl_id", "database_name", "table_name"]).select(
        F.col("_next").alias("crawl_id"), "database_name", "table_name", "column_name", F.col("data_type").alias("old_type")
    )
    joined = cur.drop("prev_crawl_id").join(prev, ["crawl_id", "database_name", "table_name", "column_name"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("type_changed"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "crawl_id", "database_name", "table_name", "column_name", "change", "old_type", "new_type"
    )


def column_history(columns: DataFrame) -> DataFrame:
    """Per registered column and type: first and last crawl time, number of crawls."""
    return columns.groupBy("database_name", "table_name", "column_name", "data_type").agg(
        F.min("crawled_at").alias("first_seen"),
        F.max("crawled_at").alias("last_seen"),
        F.countDistinct("crawl_id").alias("crawls"),
    )


def partition_registry(files: DataFrame, table: str = "products") -> DataFrame:
    """Every partition of ``<zone>/<table>`` that a listing ever showed, as it stands after the last one.

    (zone, partition, status, files, bytes, changed_in): a partition is
    ``active`` if its zone's last listing holds data files of it and else
    ``deprecated``, with the numbers it last had.  ``changed_in`` is the listing
    that last changed its status or numbers.  Listings of a zone follow each
    other by their first ``listed_at``, then by id.
    """
    by_zone = Window.partitionBy("zone")
    crawls = files.groupBy("zone", "crawl_id").agg(F.min("listed_at").alias("at"))
    crawls = crawls.withColumn("n", F.row_number().over(by_zone.orderBy("at", "crawl_id"))).withColumn("last", F.max("n").over(by_zone)).drop("at")
    # Neither the partition's folder nor the file in it is nested further.
    inside = F.substring(F.col("path"), F.length("zone") + len(table) + 3, F.length("path"))
    direct = data_files(files).where(F.col("path").startswith(F.concat("zone", F.lit(f"/{table}/")))).withColumn("parts", F.split(inside, "/"))
    direct = direct.where((F.size("parts") == 2) & F.col("parts")[0].contains("="))
    seen = direct.groupBy("zone", "crawl_id", F.col("parts")[0].alias("partition")).agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    seen = seen.join(crawls, ["zone", "crawl_id"])
    before = Window.partitionBy("zone", "partition").orderBy("n")
    same = (F.lag("n").over(before) == F.col("n") - 1) & (F.lag("files").over(before) == F.col("files")) & F.lag("bytes").over(before).eqNullSafe(F.col("bytes"))
    seen = seen.withColumn("changed", F.when(~F.coalesce(same, F.lit(False)), F.col("n")))
    latest = seen.groupBy("zone", "partition").agg(F.max(F.struct("n", "files", "bytes", "last")).alias("is"), F.max("changed").alias("changed"))
    active = F.col("is.n") == F.col("is.last")
    latest = latest.select(
        "zone", "partition", F.when(active, "active").otherwise("deprecated").alias("status"), "is.files", "is.bytes",
        F.when(active, F.col("changed")).otherwise(F.col("is.n") + 1).alias("n"),
    )
    return latest.join(crawls.select("zone", "n", F.col("crawl_id").alias("changed_in")), ["zone", "n"]).drop("n")
