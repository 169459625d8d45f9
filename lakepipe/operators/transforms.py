"""Projections, filters and conformance of product rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnError(ValueError):
    """A column the target schema needs is not in the source."""


def conform_schema(df: DataFrame, target: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rebind rows by name to ``target``, dropping undeclared columns.

    A target column missing from the source is an error naming the column,
    never a silently added null column.
    """
    have = set(df.columns)
    for f in target.fields:
        if f.name not in have:
            raise MissingColumnError(f"target column {f.name!r} is missing from the source")
    cols = [F.col(c) for c in keep] + [F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields]
    return df.select(*cols)


def equality_filter(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def key_text_projection(df: DataFrame, key: str = "sku", text: str = "name", keep: Sequence[str] = ()) -> DataFrame:
    """The key and text columns behind the ``keep`` ones, resolved as column names, never as literals."""
    return df.select(*map(F.col, keep), F.col(key), F.col(text))


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as text under its own name; null stays null."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])
