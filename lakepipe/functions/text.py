"""Text expressions: secret redaction and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value after ``apiKey=`` runs to the next '&', white space or the end.
_API_KEY_VALUE = r"(?U)apiKey=[^&\s]*"


def redact_api_keys(message: Column) -> Column:
    """Replace every API key value in a message by REDACTED, keeping ``apiKey=``."""
    return F.regexp_replace(message, _API_KEY_VALUE, "apiKey=REDACTED")


def normalize_name(name: Column) -> Column:
    """Lower-cased, white-space runs made one space, ends trimmed; empty becomes null."""
    norm = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.when(norm != "", norm)
