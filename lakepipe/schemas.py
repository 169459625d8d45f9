"""Declared schemas of the product feed and its derived tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The ten declared product fields, in trusted-table order.
PRODUCT_FIELDS: list[tuple[str, object]] = [
    ("sku", LongType()),
    ("productId", LongType()),
    ("name", StringType()),
    ("source", StringType()),
    ("type", StringType()),
    ("active", BooleanType()),
    ("lowPriceGuarantee", BooleanType()),
    ("activeUpdateDate", StringType()),
    ("regularPrice", DoubleType()),
    ("salePrice", DoubleType()),
]

TRUSTED_SCHEMA = StructType([StructField(n, t, True) for n, t in PRODUCT_FIELDS])
TRUSTED_COLUMNS = [n for n, _ in PRODUCT_FIELDS]

# What the API sends: the declared fields plus the feed's ``new`` flag.
SOURCE_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in PRODUCT_FIELDS[:5]]
    + [StructField("new", BooleanType(), True)]
    + [StructField(n, t, True) for n, t in PRODUCT_FIELDS[5:]]
)

# Attributes whose change makes a new product version.
TRACKED_FIELDS = ["productId", "name", "source", "type", "active", "regularPrice", "salePrice"]

ANALYTICS_ENTITY = StructType(
    [StructField("Entity", StringType(), True), StructField("Category", StringType(), True)]
)
ANALYTICS_SCHEMA = StructType(
    [
        StructField("sku", StringType(), True),
        StructField("name", StringType(), True),
        StructField("entities", ArrayType(ANALYTICS_ENTITY, True), True),
    ]
)

DETECTED_ENTITY = StructType(
    [
        StructField("Text", StringType(), True),
        StructField("Type", StringType(), True),
        StructField("Score", DoubleType(), True),
    ]
)

TRUSTED_DATABASE = "retail_trusted"
LANDING_DATABASE = "retail_landing"
ANALYTICS_DATABASE = "retail_analytics"
PRODUCTS_TABLE = "products"
