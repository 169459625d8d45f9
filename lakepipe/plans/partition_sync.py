"""Keeping registered partitions in line with file listings, by changing only what differs.

Each zone has a table with one partition per folder.  What is known of a folder
(its status, files, bytes and the listing that last changed it) is a property of
the table, so the catalog alone tells what is registered, and one comparison
with a new listing finds the entries to alter.  A folder without files loses its
registration but stays listed as deprecated; no data is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import workspace
from ..operators import files as crawl
from ..schemas import ANALYTICS_SCHEMA, TRUSTED_SCHEMA
from ..sources import catalog as cat
from ..sources.tables import read_table

TABLE = "listed_products"
_PREFIX = "lakepipe.folder."
#: Entries that one statement alters.
BATCH = 500


def registered_partitions(spark: SparkSession, zone: str) -> dict[str, str]:
    """What the catalog says of each folder ever registered: ``status files bytes listing``."""
    database = f"retail_{zone}"
    if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(f"{database}.{TABLE}"):
        return {}
    properties = cat.table_properties(spark, database, TABLE)
    return {key.removeprefix(_PREFIX): value for key, value in properties.items() if key.startswith(_PREFIX)}


def sync_partitions(spark: SparkSession, files: DataFrame, lake_root: str) -> int:
    """Bring each zone's table in line with the listings in ``files``; returns how many entries were altered."""
    wanted: dict[str, dict[str, str]] = {}
    for row in crawl.partition_registry(files).toLocalIterator():
        wanted.setdefault(row["zone"], {})[row["partition"]] = f"{row['status']} {row['files']} {row['bytes']} {row['changed_in']}"
    altered = 0
    for zone, folders in wanted.items():
        database, known, root = f"retail_{zone}", registered_partitions(spark, zone), f"{lake_root}/{zone}/products"
        # A table over another lake's folders is replaced.
        if not known or not cat.table_location(spark, database, TABLE).endswith(root.removeprefix("file:")):
            known = {}
            schema, fmt = (TRUSTED_SCHEMA, "parquet") if zone == "trusted" else (ANALYTICS_SCHEMA if zone == "analytics" else TRUSTED_SCHEMA, "json")
            columns = [(f.name, f.dataType.simpleString(), False) for f in schema.fields] + [("folder", "string", True)]
            cat.ensure_database(spark, database)
            cat.replace_table(spark, database, TABLE, cat.table_ddl(columns, fmt, root))
        changed = sorted(folder for folder, state in folders.items() if known.get(folder) != state)
        for k in range(0, len(changed), BATCH):
            some = changed[k : k + BATCH]
            _register(spark, database, [f for f in some if folders[f].startswith("active") and not known.get(f, "").startswith("active")], root)
            _unregister(spark, database, [f for f in some if folders[f].startswith("deprecated") and known.get(f, "").startswith("active")])
            cat.set_table_properties(spark, database, TABLE, {_PREFIX + folder: folders[folder] for folder in some})
        altered += len(changed)
    return altered


def _register(spark: SparkSession, database: str, folders: list[str], root: str) -> None:
    entries = " ".join(f"PARTITION (folder = {cat.sql_string(f)}) LOCATION {cat.sql_string(f'{root}/{f}')}" for f in folders)
    if entries:
        spark.sql(f"ALTER TABLE {cat.qualified(database, TABLE)} ADD IF NOT EXISTS {entries}")


def _unregister(spark: SparkSession, database: str, folders: list[str]) -> None:
    entries = ", ".join(f"PARTITION (folder = {cat.sql_string(f)})" for f in folders)
    if entries:
        spark.sql(f"ALTER TABLE {cat.qualified(database, TABLE)} DROP IF EXISTS {entries}")


def partition_registration_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the partitions of all file listings; returns what the catalog then says of each."""
    files = read_table(spark, tables_dir, "lake_files")
    sync_partitions(spark, files, f"{workspace.job_dir(spark, 'partition_sync')}/lake")
    rows = []
    for (zone,) in files.select("zone").distinct().collect():
        for folder, state in registered_partitions(spark, zone).items():
            status, n_files, n_bytes, listing = state.split(" ")
            rows.append((zone, folder, status, int(n_files), None if n_bytes == "None" else int(n_bytes), int(listing)))
    return spark.createDataFrame(rows, "zone string, partition string, status string, files long, bytes long, changed_in long")
