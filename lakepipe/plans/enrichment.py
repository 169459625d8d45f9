"""Entity enrichment: rule detection on product names and documents, and the
analytics records written from it.

The enrichment job is one narrow plan from the trusted rows to the written
JSON lines: scan, project key and text, detect, filter, reshape, write.  No
shuffle and no Python worker is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..operators import entities as ent
from ..operators.schema_inference import infer_json_columns
from ..operators.transforms import key_text_projection, stringify_columns
from ..schemas import ANALYTICS_DATABASE, ANALYTICS_SCHEMA, PRODUCTS_TABLE, TRUSTED_DATABASE
from ..sources import catalog as cat
from ..sources import landing
from ..sources.json_lines import read_json, read_json_text, write_json_version
from ..sources.tables import read_table
from .detector import analytics_records
from .etl import build_trusted
from .reporting import PRODUCT_NAMES, fill_template, run_sql_list, statement_lists

_MATCH_COLUMNS = ["rule_id", "begin", "end", "text", "type", "score"]


def _rules(spark: SparkSession, tables_dir: str, langs=None) -> list[ent.EntityRule]:
    return ent.load_rules(read_table(spark, tables_dir, "entity_rules"), langs)


def detect_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule match in every trusted product name (English and any-language rules)."""
    rules = _rules(spark, tables_dir, langs=(None, "en"))
    rows = landing.typed_json_scan(read_table(spark, tables_dir, "landing_lines").select("line_id", "value"))
    found = rows.select("line_id", F.explode(ent.detect_entities(F.col("name"), rules)).alias("m"))
    return found.select("line_id", *[F.col(f"m.{c}").alias(c) for c in _MATCH_COLUMNS])


def document_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule match in every document, using rules of its language or of any language."""
    rules = _rules(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = docs.select("doc_id", F.explode(ent.detect_entities(F.col("text"), rules, F.col("lang"))).alias("m"))
    return found.select("doc_id", *[F.col(f"m.{c}").alias(c) for c in _MATCH_COLUMNS])


def publish_analytics(spark: SparkSession, records: DataFrame, table_root: str, version: str | None = None, infer: bool = False) -> tuple[str, list]:
    """Write analytics records as a version of the table and register it.

    A ``version`` that is complete is not written again.  With ``infer`` the
    registered columns follow from the records.  Returns (version path, columns).
    """
    path = write_json_version(records.select("sku", "name", "entities"), table_root, version)
    columns = infer_json_columns(read_json_text(spark, path)) if infer else []
    columns = columns or [(f.name, f.dataType.simpleString()) for f in ANALYTICS_SCHEMA.fields]
    cat.publish_table(spark, ANALYTICS_DATABASE, PRODUCTS_TABLE, path, columns, fmt="json")
    return path, columns


def enrich_trusted(rows: DataFrame, rules: list[ent.EntityRule], keep: Sequence[str] = ()) -> DataFrame:
    """Analytics records of trusted rows: sku as text, name, confident rule entities; before them the ``keep`` columns as text."""
    keyed = stringify_columns(key_text_projection(rows, "sku", "name", keep))
    return ent.enrich(keyed, rules, "name")


def enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole enrichment job; returns the written analytics records as read back."""
    rules = _rules(spark, tables_dir, langs=(None, "en"))
    rows = landing.trusted_rows(read_table(spark, tables_dir, "landing_lines").select("value"))
    root = f"{workspace.job_dir(spark, 'enrichment')}/analytics/products"
    path, _ = publish_analytics(spark, enrich_trusted(rows, rules), root)
    return read_json(spark, path, ANALYTICS_SCHEMA)


def enrich_query(spark: SparkSession, statement: str, rules: list[ent.EntityRule]) -> DataFrame:
    """The rows of a SQL query as text columns, with the entities found in its last column."""
    rows = stringify_columns(spark.sql(statement))
    return ent.enrich(rows, rules, rows.columns[-1])


def enrich_statement(spark: SparkSession, statement: str, names: dict[str, str], database: str, rules: list[ent.EntityRule], output_root: str) -> DataFrame:
    """Run a statement file's query in ``database`` and write its rows with the entities of their last column as JSON lines.

    ``names`` fills the statement's placeholders.  The columns are those of the
    result, as text.  The output is a new version under ``output_root``, which
    takes the last run's place in the analytics table ``query_results``; returns
    the written records.
    """
    spark.catalog.setCurrentDatabase(database)
    records = enrich_query(spark, fill_template(statement, names), rules)
    path = write_json_version(records, output_root)
    cat.publish_table(spark, ANALYTICS_DATABASE, "query_results", path, [(f.name, f.dataType.simpleString()) for f in records.schema.fields])
    return read_json(spark, path, records.schema)


def sql_result_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products of the reporting view, which the statement files define, with the entities of their names."""
    build_trusted(spark, tables_dir, "sql_result_enrichment")
    lists = statement_lists(read_table(spark, tables_dir, "sql_templates"))
    run_sql_list(spark, "views", sorted(lists["views"])[:1], PRODUCT_NAMES, TRUSTED_DATABASE)
    _, _, statement = min(lists["analytics"])
    names = {"key": "productId", "text": "name", "table": f"reporting_{PRODUCT_NAMES['view']}"}
    root = f"{workspace.job_dir(spark, 'sql_results')}/analytics"
    return enrich_statement(spark, statement, names, TRUSTED_DATABASE, _rules(spark, tables_dir, langs=(None, "en")), root)


def query_enrichment(spark: SparkSession, tables_dir: str, list_name: str = "analytics") -> DataFrame:
    """Enrich the result of the first statement of a named list, run on the trusted table."""
    build_trusted(spark, tables_dir, "query_enrichment")
    _, _, text = min(statement_lists(read_table(spark, tables_dir, "sql_templates"))[list_name])
    spark.catalog.setCurrentDatabase(TRUSTED_DATABASE)
    return enrich_query(spark, fill_template(text, PRODUCT_NAMES), _rules(spark, tables_dir, langs=(None, "en")))


def analytics_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every enriched detector record as JSON lines; read them back."""
    records = analytics_records(read_table(spark, tables_dir, "detector_output"), keep_request_id=False, need_text=True)
    root = f"{workspace.job_dir(spark, 'analytics_sink')}/analytics/products"
    path = write_json_version(records, root)
    cat.publish_table(
        spark, ANALYTICS_DATABASE, PRODUCTS_TABLE, path,
        [(f.name, f.dataType.simpleString()) for f in ANALYTICS_SCHEMA.fields],
    )
    return read_json(spark, path, ANALYTICS_SCHEMA)


def analytics_catalog_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the analytics records with an inferred schema; list its columns."""
    records = analytics_records(read_table(spark, tables_dir, "detector_output"), keep_request_id=False)
    root = f"{workspace.job_dir(spark, 'analytics_crawl')}/analytics/products"
    _, columns = publish_analytics(spark, records, root, infer=True)
    # Ordinals count from 1, as in the lake's registered column lists.
    rows = [(i, name, dtype) for i, (name, dtype) in enumerate(columns, start=1)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")
