"""Column expressions over entity lists (``array<struct<Text, Type, Score, ...>>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector entities scoring strictly above this are kept; 0.5 itself is out.
CONFIDENCE_THRESHOLD = 0.5


def confident(entities: Column, threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """Entities scoring strictly above ``threshold``, order and repeats kept; never null."""
    safe = F.coalesce(entities, F.array())
    return F.filter(safe, lambda e: F.coalesce(e["Score"] > F.lit(threshold), F.lit(False)))


def reshape(entities: Column) -> Column:
    """Rename Text to Entity and Type to Category, dropping everything else; never null."""
    safe = F.coalesce(entities, F.array())
    return F.transform(safe, lambda e: F.struct(e["Text"].alias("Entity"), e["Type"].alias("Category")))


def analytics_entities(entities: Column, threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """The analytics form of a detector answer: confident entities, reshaped."""
    return reshape(confident(entities, threshold))


def text_entities(text: Column, entities: Column) -> Column:
    """``analytics_entities`` of an answer for ``text``; a null or empty text has none, whatever the answer says."""
    return analytics_entities(F.when(F.length(text) > 0, entities))


def entity_pairs(entities: Column) -> Column:
    """Unordered pairs of distinct (Type, Text) entities of one list.

    Each pair is a struct ``(a, b)`` with ``a < b`` in code-point order.  The
    pairs are built inside the row from the list itself, so no join or
    shuffle is needed to enumerate them.
    """
    keyed = F.transform(F.coalesce(entities, F.array()), lambda e: F.struct(e["Type"].alias("t"), e["Text"].alias("x")))
    items = F.array_sort(F.array_distinct(keyed))
    return F.flatten(
        F.transform(
            items,
            lambda a, i: F.transform(F.slice(items, i + 2, F.size(items) + 1), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
