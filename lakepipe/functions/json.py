"""Strict JSON parsing of records against a declared schema.

Spark's ``from_json`` already nulls a numeric or boolean field whose JSON
value has another type (a quoted number included) and keeps the other fields
of the row.  For string fields it would instead turn numbers, booleans and
nested values into text, so string fields are parsed as VARIANT and kept only
when the JSON value really is a string.  Arrays and structs may nest to any
depth: inside a struct each field is judged by itself, and an array with an
element of another kind than declared is null as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

# Field that receives the text of a line Spark could not fully convert.
FLAGGED_FIELD = "_unconverted_text"

# Options of every declared-schema parse: a quoted "NaN" is a string, not a number.
PARSE_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": FLAGGED_FIELD}

# Marks the end of a text that is checked for anything after its first value.
_END = "end-of-checked-text"

# Type names reported by schema_of_variant for JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def is_blank(value: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return value.isNull() | value.rlike(r"^\s*$")


def _parse_type(dtype: DataType) -> DataType:
    """The type that a declared type is read as: text, and times written as text, as VARIANT."""
    if isinstance(dtype, (StringType, TimestampNTZType)):
        return VariantType()
    if isinstance(dtype, ArrayType):
        return ArrayType(_parse_type(dtype.elementType), True)
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _parse_type(f.dataType), True) for f in dtype.fields])
    return dtype


def _typed_value(value: Column, dtype: DataType) -> Column:
    """The declared value of what was read as ``_parse_type(dtype)``."""
    if isinstance(dtype, StringType):
        return _strict_string(value)
    if isinstance(dtype, TimestampNTZType):
        return _strict_string(value).try_cast(dtype)
    if _parse_type(dtype) == dtype:
        return value
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda element: _typed_value(element, dtype.elementType))
    return F.when(value.isNotNull(), F.struct(*(_typed_value(value[f.name], f.dataType).alias(f.name) for f in dtype.fields)))


def parse_schema(schema: StructType) -> StructType:
    """The schema handed to ``from_json``: string fields read as VARIANT.

    It also has a field that Spark fills with the line's text when any part
    of it could not be converted (a wrong type or broken JSON).
    """
    fields = list(_parse_type(schema).fields)
    fields.append(StructField(FLAGGED_FIELD, StringType(), True))
    return StructType(fields)


def _strict_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def parse_declared(value: Column, schema: StructType) -> Column:
    """Parse JSON text into a struct of ``schema`` with strict JSON types.

    Keys match by exact case; missing keys and values of the wrong JSON type
    give null for that field only; text that is not one JSON object gives a
    struct of nulls (null only for blank input).
    """
    return typed_record(F.from_json(value, parse_schema(schema), PARSE_OPTIONS), schema, value)


def typed_record(parsed: Column, schema: StructType, value: Column) -> Column:
    """The typed record of a ``parse_schema`` struct: only real JSON strings kept.

    Spark keeps the fields it read before a syntax error and ignores text
    after an object, so a line that is flagged, or that holds anything after a
    closing brace, is checked once more: unless it is one JSON object, every
    field is null.  Other lines are parsed once.
    """
    cols = [_typed_value(parsed[f.name], f.dataType).alias(f.name) for f in schema.fields]
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    doubtful = parsed[FLAGGED_FIELD].isNotNull() | ~value.rlike(r"^[^}]*\}\s*$")
    broken = doubtful & ~is_json_object(value)
    return F.when(parsed.isNull(), F.lit(None)).when(broken, nulls).otherwise(F.struct(*cols))


def parse_declared_fields(value: Column, schema: StructType) -> list[Column]:
    """``parse_declared`` spread into one column per field.

    A line that is not a JSON object yields nulls in every field.
    """
    parsed = parse_declared(value, schema)
    return [parsed[f.name].alias(f.name) for f in schema.fields]


def variant_kind_fits(v: Column, dtype) -> Column:
    """Whether a VARIANT value is null or of the JSON kind ``dtype`` needs."""
    kind = F.schema_of_variant(v)
    if isinstance(dtype, LongType):
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    elif isinstance(dtype, DoubleType):
        ok = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    elif isinstance(dtype, BooleanType):
        ok = kind == F.lit("BOOLEAN")
    elif isinstance(dtype, StringType):
        ok = kind == F.lit("STRING")
    else:
        raise ValueError(f"unsupported declared type {dtype}")
    return v.isNull() | (kind == F.lit("VOID")) | ok


def parse_variants(value: Column, schema: StructType) -> Column:
    """Parse JSON text into a struct holding every declared field as VARIANT."""
    vschema = StructType([StructField(f.name, VariantType(), True) for f in schema.fields])
    return F.from_json(value, vschema, PARSE_OPTIONS)


def is_json_object(value: Column) -> Column:
    """True when the text is one JSON object and nothing else; keys may repeat.

    Parsers stop at the end of the first value, so the text is read as the
    first of two array elements: anything after an object breaks the array or
    moves the second element.
    """
    pair = F.concat(F.lit("["), value, F.lit(f',"{_END}"]'))
    alone = (F.json_array_length(pair) == 2) & (F.get_json_object(pair, "$[1]") == _END)
    return F.coalesce(value.rlike(r"^\s*\{") & alone, F.lit(False))


def record_to_json(record: Column) -> Column:
    """One JSON line for a struct, null fields written as null."""
    return F.to_json(record, {"ignoreNullFields": "false"})
