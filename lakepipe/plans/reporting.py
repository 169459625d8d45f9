"""SQL surface: reporting views, SQL statement batches and stored query results.

Views are catalog views over the registered trusted table, so they are
never materialised and filters reach the Parquet scan (PushedFilters).
Statement files are filled by quoting names as identifiers, never by
splicing free text.
"""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..schemas import PRODUCTS_TABLE, TRUSTED_COLUMNS, TRUSTED_DATABASE
from ..sources import catalog as cat
from ..sources.tables import read_table
from .etl import build_trusted
from .sql import TRUSTED_ROWS_SQL

log = logging.getLogger(__name__)

REPORT_VIEW = "reporting_bestbuy_products"
ACTIVE_VIEW = "reporting_bestbuy_products_active"


def create_equality_view(
    spark: SparkSession, database: str, view: str, table: str, column: str, value
) -> str:
    """Create or replace ``database.view`` as all rows of ``table`` where ``column = value``."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {cat.qualified(database, view)} AS "
        f"SELECT * FROM {cat.qualified(database, table)} "
        f"WHERE {cat.quote_ident(column)} = {cat.sql_string(str(value))}"
    )
    return f"{database}.{view}"


def create_active_view(spark: SparkSession, database: str, view: str, base_view: str) -> str:
    """Create or replace a view of the rows of ``base_view`` whose ``active`` is true."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {cat.qualified(database, view)} AS "
        f"SELECT * FROM {cat.qualified(database, base_view)} WHERE active"
    )
    return f"{database}.{view}"


def reporting_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the trusted table, publish the 'bestbuy' reporting view, read it."""
    build_trusted(spark, tables_dir, "reporting")
    create_equality_view(spark, TRUSTED_DATABASE, REPORT_VIEW, PRODUCTS_TABLE, "source", "bestbuy")
    return spark.table(cat.qualified(TRUSTED_DATABASE, REPORT_VIEW)).select(*TRUSTED_COLUMNS)


def view_on_view(spark: SparkSession, tables_dir: str, list_name: str = "views") -> DataFrame:
    """The active rows of the reporting view, as a second view built on the first.

    The views come from the ``views`` list of statement files, run in order
    (first view, then the view on it); without such a list the same two
    views are created directly.
    """
    build_trusted(spark, tables_dir, "view_on_view")
    lists = statement_lists(read_table(spark, tables_dir, "sql_templates"))
    if list_name in lists:
        run_sql_list(spark, list_name, lists[list_name], PRODUCT_NAMES, TRUSTED_DATABASE)
    else:
        create_equality_view(spark, TRUSTED_DATABASE, REPORT_VIEW, PRODUCTS_TABLE, "source", "bestbuy")
        create_active_view(spark, TRUSTED_DATABASE, ACTIVE_VIEW, REPORT_VIEW)
    return spark.table(cat.qualified(TRUSTED_DATABASE, ACTIVE_VIEW)).select(*TRUSTED_COLUMNS)


# ---------------------------------------------------------------- stored results


def store_result(spark: SparkSession, result: DataFrame, results_root: str, query_id: str | None = None) -> str:
    """Write a query's result under ``<results_root>/<query_id>``; return the id."""
    query_id = query_id or uuid.uuid4().hex
    result.write.mode("errorifexists").parquet(f"{results_root.rstrip('/')}/{query_id}")
    return query_id


def read_result(spark: SparkSession, results_root: str, query_id: str) -> DataFrame:
    """Read a stored query result back by its id."""
    return spark.read.parquet(f"{results_root.rstrip('/')}/{query_id}")


def query_result_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reporting query, store its result under its id, read it back by id."""
    table, _ = build_trusted(spark, tables_dir, "query_results")
    result = table.where(F.col("source") == F.lit("bestbuy"))
    root = f"{workspace.job_dir(spark, 'query_results')}/results"
    query_id = store_result(spark, result, root)
    return read_result(spark, root, query_id).select(*TRUSTED_COLUMNS)


# ---------------------------------------------------------------- statement batches


class SqlStatementError(RuntimeError):
    """A statement of a list failed; later statements of the list were not run."""

    def __init__(self, list_name: str, seq_no: int, file_name: str, cause: Exception):
        super().__init__(f"SQL list {list_name!r} statement {seq_no} ({file_name}) failed: {cause}")
        self.list_name, self.seq_no, self.file_name = list_name, seq_no, file_name


_PLACEHOLDER = re.compile(r"[A-Za-z0-9_]*\{(\w+)\}[A-Za-z0-9_]*")


def fill_template(sql_text: str, names: dict[str, str]) -> str:
    """Replace each name containing ``{placeholder}`` by the quoted identifier it spells."""

    def quote(m: re.Match) -> str:
        word = m.group(0)
        for key, value in names.items():
            word = word.replace("{" + key + "}", value)
        if "{" in word:
            raise KeyError(f"unknown placeholder in {m.group(0)!r}")
        return cat.quote_ident(word)

    return _PLACEHOLDER.sub(quote, sql_text)


@dataclass
class StatementOutcome:
    list_name: str
    seq_no: int
    file_name: str
    status: str
    query_id: str | None = None
    error: str | None = None


def run_sql_list(
    spark: SparkSession,
    list_name: str,
    statements: list[tuple[int, str, str]],
    names: dict[str, str],
    database: str,
    results_root: str | None = None,
    raise_on_failure: bool = True,
) -> list[StatementOutcome]:
    """Run one list's statements in ``seq_no`` order against ``database``.

    Queries that return rows have their result stored under a new query id
    when ``results_root`` is given.  The first failure stops the list:
    earlier statements stay applied, later ones are reported 'not_run'.
    """
    spark.catalog.setCurrentDatabase(database)
    outcomes: list[StatementOutcome] = []
    failed: SqlStatementError | None = None
    for seq_no, file_name, text in sorted(statements):
        if failed is not None:
            outcomes.append(StatementOutcome(list_name, seq_no, file_name, "not_run"))
            continue
        try:
            df = spark.sql(fill_template(text, names))
            query_id = None
            if results_root is not None and df.columns and not df.isStreaming:
                query_id = store_result(spark, df, results_root)
            outcomes.append(StatementOutcome(list_name, seq_no, file_name, "succeeded", query_id))
        except Exception as exc:  # any failure stops the list
            failed = SqlStatementError(list_name, seq_no, file_name, exc)
            log.error("%s", failed)
            outcomes.append(StatementOutcome(list_name, seq_no, file_name, "failed", error=str(failed)))
    if failed is not None and raise_on_failure:
        raise failed
    return outcomes


# Names filled into the statement files of the product feed.
PRODUCT_NAMES = {"table": PRODUCTS_TABLE, "view": "bestbuy_products", "key": "sku", "text": "name"}


def statement_lists(templates: DataFrame) -> dict[str, list[tuple[int, str, str]]]:
    """Statement files by list name (a small, fixed configuration table)."""
    lists: dict[str, list[tuple[int, str, str]]] = {}
    for r in templates.select("list_name", "seq_no", "file_name", "sql_text").collect():
        lists.setdefault(r["list_name"], []).append((r["seq_no"], r["file_name"], r["sql_text"]))
    return lists


def sql_template_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every named list of statement files; one status row per statement."""
    build_trusted(spark, tables_dir, "sql_batch")
    lists = statement_lists(read_table(spark, tables_dir, "sql_templates"))
    root = f"{workspace.job_dir(spark, 'sql_batch')}/results"
    rows = []
    for list_name in sorted(lists):
        for o in run_sql_list(spark, list_name, lists[list_name], PRODUCT_NAMES, TRUSTED_DATABASE, root,
                              raise_on_failure=False):
            rows.append((o.list_name, o.seq_no, o.file_name, o.status))
    return spark.createDataFrame(rows, "list_name string, seq_no int, file_name string, status string")

# ---------------------------------------------------------------- reference SQL (DuckDB)

BESTBUY_VIEW_ROWS_SQL = f"SELECT * FROM ({TRUSTED_ROWS_SQL}) WHERE source = 'bestbuy'"

ACTIVE_BESTBUY_VIEW_ROWS_SQL = f"SELECT * FROM ({BESTBUY_VIEW_ROWS_SQL}) WHERE active"

NORMALIZED_VIEW = "reporting_bestbuy_products_any_spelling"


def create_normalized_view(
    spark: SparkSession, database: str, view: str, table: str, column: str, value: str
) -> str:
    """Create or replace a view of rows whose trimmed, lower-cased ``column`` equals ``value``."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {cat.qualified(database, view)} AS "
        f"SELECT * FROM {cat.qualified(database, table)} "
        f"WHERE lower(trim({cat.quote_ident(column)})) = {cat.sql_string(value.strip().lower())}"
    )
    return f"{database}.{view}"


def normalized_reporting_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting view with source compared after trimming and lower-casing.

    Catches the spellings ('BestBuy', ' bestbuy') that the exact view misses.
    """
    build_trusted(spark, tables_dir, "normalized_view")
    create_normalized_view(spark, TRUSTED_DATABASE, NORMALIZED_VIEW, PRODUCTS_TABLE, "source", "bestbuy")
    return spark.table(cat.qualified(TRUSTED_DATABASE, NORMALIZED_VIEW)).select(*TRUSTED_COLUMNS)


NORMALIZED_VIEW_ROWS_SQL = f"SELECT * FROM ({TRUSTED_ROWS_SQL}) WHERE lower(trim(source, ' ')) = 'bestbuy'"
