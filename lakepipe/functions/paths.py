"""Path expressions for object listings of the lake's zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_decoy(path: Column) -> Column:
    """Job markers and checksum files: paths ending with ``_SUCCESS`` or ``crc``."""
    return path.endswith("_SUCCESS") | path.endswith("crc")


def first_partition_segment(path: Column) -> Column:
    """The first path segment holding '=' (e.g. ``type=Music``), or null."""
    seg = F.regexp_extract(path, r"(?:^|/)([^/]*=[^/]*)(?:/|$)", 1)
    return F.when(seg != "", seg)


def partition_value(path: Column, table_prefix: str, column: str, direct_only: bool = True) -> Column:
    """The value of ``column`` for a file under ``<table_prefix>/<column>=<value>/``.

    With ``direct_only`` the file must sit directly in the partition folder
    (no further '/'), which leaves out ``_temporary/`` leftovers.  Null when
    the path is not such a file.
    """
    import re

    tail = r"[^/]+$" if direct_only else r".+$"
    pattern = "^" + re.escape(table_prefix.rstrip("/")) + "/" + re.escape(column) + r"=([^/]*)/" + tail
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))
