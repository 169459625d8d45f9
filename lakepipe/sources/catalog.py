"""Spark catalog access: databases, external tables, partitions and views.

Names are always quoted as identifiers, never spliced as free SQL text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import workspace
from ..operators.schema_inference import distinct_names


def quote_ident(name: str) -> str:
    """Quote one identifier part with backticks."""
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def sql_string(text: str) -> str:
    """A SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` under the shared folder if it does not exist."""
    if spark.catalog.databaseExists(database):
        return
    location = f"{workspace.shared_root(spark)}/lakepipe/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)} LOCATION {sql_string(location)}")


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def replace_table(spark: SparkSession, database: str, table: str, ddl: str, partitioned: bool = False) -> None:
    """Register ``table`` anew as ``ddl`` (columns, format, location) says, without touching files.

    The new entry is complete, partitions included, before it takes the old
    one's name, so readers by name never find a half-made table.
    """
    made, old = f"{table}__next", f"{table}__previous"
    for left in (made, old):
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, left)}")
    spark.sql(f"CREATE TABLE {qualified(database, made)} {ddl}")
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {qualified(database, made)} SYNC PARTITIONS")
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {qualified(database, table)} RENAME TO {qualified(database, old)}")
    spark.sql(f"ALTER TABLE {qualified(database, made)} RENAME TO {qualified(database, table)}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, old)}")


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    partition_cols: Sequence[str] = (),
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
) -> str:
    """Register (or re-register) an external table over ``path``.

    Partitioned tables get their partitions recovered from the folder layout,
    and registrations of partitions whose files are gone are dropped.
    Dropping an external table never deletes its files.
    """
    ensure_database(spark, database)
    cols = [f for f in schema.fields if f.name not in partition_cols]
    parts = [f for f in schema.fields if f.name in partition_cols]
    ordered = StructType(cols + parts)
    ddl = f"({_ddl_columns(ordered)}) USING {fmt}"
    if partition_cols:
        ddl += " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in partition_cols) + ")"
    ddl += f" LOCATION {sql_string(path)}"
    if properties:
        props = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items())
        ddl += f" TBLPROPERTIES ({props})"
    replace_table(spark, database, table, ddl, bool(partition_cols))
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def set_table_properties(spark: SparkSession, database: str, table: str, props: dict[str, str]) -> None:
    if not props:
        return
    body = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {qualified(database, table)} SET TBLPROPERTIES ({body})")


def catalog_table_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a registered table by database and name."""
    return spark.table(qualified(database, table))


def table_columns(spark: SparkSession, database: str, table: str) -> list[tuple[str, str]] | None:
    """The registered (name, type text) columns of a table, or None when absent."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    return [(c.name, c.dataType) for c in spark.catalog.listColumns(f"{database}.{table}")]


def publish_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    columns: Sequence[tuple[str, str]],
    fmt: str = "json",
) -> None:
    """Point a table at a new, fully written folder.

    When the registered columns are unchanged this is one catalog update
    (``SET LOCATION``), so readers by name see the old folder or the new
    one, never a mix.  A changed schema re-registers the table.
    """
    ensure_database(spark, database)
    name = qualified(database, table)
    columns = distinct_names(list(columns))
    if table_columns(spark, database, table) == [(c, t) for c, t in columns]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(path)}")
    else:
        cols = ", ".join(f"{quote_ident(c)} {t}" for c, t in columns)
        replace_table(spark, database, table, f"({cols}) USING {fmt} LOCATION {sql_string(path)}")
    spark.catalog.refreshTable(f"{database}.{table}")


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """The storage location of a registered table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"{database}.{table} has no location")


def _provider(spark: SparkSession, database: str, table: str) -> str:
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect():
        if r[0] == "Provider":
            return r[1]
    return "parquet"


def _partition_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(f"{database}.{table}") if c.isPartition]


def star_views(spark: SparkSession, database: str, table: str) -> list[tuple[str, str]]:
    """Views of ``database`` that select all columns of ``table``, or of such a view, as (name, SELECT text), bases first."""
    texts = {}
    for row in spark.sql(f"SHOW VIEWS IN {quote_ident(database)}").where("NOT isTemporary").collect():
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, row.viewName)}").where("col_name = 'View Text'")
        texts[row.viewName] = described.first().data_type
    bases, found = [table], []
    for base in bases:
        selects = re.compile(rf"\s*SELECT\s+\*\s+FROM\s+`?{re.escape(database)}`?\.`?{re.escape(base)}`?(\s|$)", re.IGNORECASE)
        here = [(view, text) for view, text in texts.items() if view not in bases and selects.match(text)]
        found += here
        bases += [view for view, _ in here]
    return found


def table_properties(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()}


def plain_type(type_text: str) -> str:
    """A type's text in lower case without spaces, as types are compared."""
    return re.sub(r"\s+", "", type_text).lower()


def set_columns(spark: SparkSession, database: str, table: str, columns: Sequence[tuple[str, str, bool]], fmt: str = "parquet") -> bool:
    """Make ``columns`` (name, type text, whether it partitions) the registered ones; True if that changed anything.

    Names compare without case and keep the registered spelling.  New data
    columns are appended to the entry; any other change registers the table anew
    over the same files, with its properties.  A table that does not exist is
    created without files.
    """
    ensure_database(spark, database)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        location = f"{workspace.shared_root(spark)}/lakepipe/catalog/{database}.db/{table}"
        replace_table(spark, database, table, table_ddl(columns, fmt, location))
        return True
    current = {c.name.lower(): (c.name, plain_type(c.dataType), c.isPartition) for c in spark.catalog.listColumns(f"{database}.{table}")}
    wanted = {name.lower(): (current.get(name.lower(), (name,))[0], plain_type(kind), partitions) for name, kind, partitions in columns}
    if wanted == current:
        return False
    added = [wanted[name] for name in wanted if name not in current]
    if all(wanted.get(name) == column for name, column in current.items()) and not any(partitions for *_, partitions in added):
        body = ", ".join(f"{quote_ident(name)} {kind}" for name, kind, _ in added)
        spark.sql(f"ALTER TABLE {qualified(database, table)} ADD COLUMNS ({body})")
    else:
        kept = {k: v for k, v in table_properties(spark, database, table).items() if k.startswith("lakepipe.")}
        location = table_location(spark, database, table)
        ddl = table_ddl(list(wanted.values()), _provider(spark, database, table), location)
        has_partitions = any(partitions for *_, partitions in wanted.values()) and workspace.holds_files(spark, location)
        replace_table(spark, database, table, ddl, has_partitions)
        set_table_properties(spark, database, table, kept)
    spark.catalog.refreshTable(f"{database}.{table}")
    return True


def table_ddl(columns: Sequence[tuple[str, str, bool]], fmt: str, location: str) -> str:
    ordered = sorted(columns, key=lambda column: column[2])
    ddl = "(" + ", ".join(f"{quote_ident(name)} {kind}" for name, kind, _ in ordered) + f") USING {fmt}"
    by = ", ".join(quote_ident(name) for name, _, partitions in ordered if partitions)
    return ddl + (f" PARTITIONED BY ({by})" if by else "") + f" LOCATION {sql_string(location)}"


#: Types that Parquet files of another type can still be read as.
_READABLE_AS = {"int": {"bigint", "double"}, "smallint": {"int", "bigint", "double"}, "float": {"double"}, "date": {"timestamp_ntz"}}


def unreadable_columns(spark: SparkSession, database: str, table: str) -> list[tuple[str, str, str]]:
    """(name, registered type, type in the files) of columns whose Parquet files cannot be read as registered."""
    location = table_location(spark, database, table)
    if _provider(spark, database, table) != "parquet" or not workspace.holds_files(spark, location):
        return []
    stored = {f.name.lower(): plain_type(f.dataType.simpleString()) for f in spark.read.parquet(location).schema.fields}
    found = []
    for column in spark.catalog.listColumns(f"{database}.{table}"):
        kind, in_files = plain_type(column.dataType), stored.get(column.name.lower())
        if in_files and not column.isPartition and kind != in_files and kind not in _READABLE_AS.get(in_files, ()):
            found.append((column.name, kind, in_files))
    return found
