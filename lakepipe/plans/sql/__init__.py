"""Reference SQL (DuckDB dialect) that states what some jobs return.

The statements read the raw tables as views named after them and are used
to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


# Landing lines parsed with the ten declared fields, one row per non-blank line.
TYPED_LANDING_RECORDS_SQL = load("typed_landing_records")

# The trusted table's rows: the parsed lines, with an empty type read back as null.
TRUSTED_ROWS_SQL = (
    "SELECT sku, productId, name, source, NULLIF(type, '') AS type, active, lowPriceGuarantee, "
    "activeUpdateDate, regularPrice, salePrice FROM (" + TYPED_LANDING_RECORDS_SQL + ")"
)
