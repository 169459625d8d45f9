"""The full nested schema of JSON documents, at any depth, in one pass.

Each task walks its documents once and keeps one row of counts for each path
it meets; the rows of all tasks are then added up by path.  Nothing is
sampled, and only the schema itself, one row per path, reaches the driver.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import quote_ident

#: The step of a path from an array to its elements; other steps are "." and a key.
ELEMENTS = "[]"
KINDS = ["integers", "numbers", "booleans", "strings", "structs", "arrays"]
#: Counts of this many paths are handed on before a task goes on, so that keys without end never fill its memory.
PATHS_IN_MEMORY = 200_000


def _no_number(text: str):
    raise ValueError(f"{text} is no JSON")


def _kind(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "booleans"
    if isinstance(value, int):
        return "integers" if -(2**63) <= value < 2**63 else "numbers"
    return {float: "numbers", str: "strings", dict: "structs", list: "arrays"}[type(value)]


def count_kinds(document: str | None, counts: Counter) -> None:
    """Add to ``counts`` the (path, kind) of every value inside ``document``; what is not one JSON object adds nothing.

    Of a key that an object repeats, the last value counts.
    """
    try:
        root = json.loads(document or "", parse_constant=_no_number)
    except ValueError:
        return
    todo = [((), root)] if isinstance(root, dict) else []
    while todo:
        path, value = todo.pop()
        inside = [((*path, "." + key), v) for key, v in value.items()] if isinstance(value, dict) else [((*path, ELEMENTS), v) for v in value]
        for place, child in inside:
            counts[place, _kind(child)] += 1
            if isinstance(child, (dict, list)):
                todo.append((place, child))


def path_kinds(documents: DataFrame, column: str) -> DataFrame:
    """For each path, given as its steps, how many values of each of ``KINDS`` stand there; nulls count in none."""

    def rows(counts: Counter) -> pd.DataFrame:
        paths: dict[tuple, dict] = {}
        for (path, kind), n in counts.items():
            # Half a surrogate pair, which a JSON escape can give, has no UTF-8 form.
            steps = [step.encode("utf-8", "replace").decode() for step in path]
            paths.setdefault(path, {"steps": steps, **dict.fromkeys(KINDS, 0)}).update({kind: n} if kind else {})
        return pd.DataFrame(list(paths.values()), columns=["steps", *KINDS])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for document in batch[column]:
                count_kinds(document, counts)
                if len(counts) > PATHS_IN_MEMORY:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = documents.select(column).mapInPandas(count, "steps array<string>, " + ", ".join(f"{kind} long" for kind in KINDS))
    return counted.groupBy("steps").agg(*(F.sum(kind).alias(kind) for kind in KINDS))


class Node:
    """The values at one path: how many there are of each kind, and what stands below."""

    def __init__(self) -> None:
        self.kinds: Counter = Counter()
        self.below: dict[str, Node] = {}

    @property
    def present(self) -> int:
        return self.kinds.total()

    @property
    def data_type(self) -> str:
        kinds = {kind for kind, n in self.kinds.items() if n}
        if kinds == {"integers", "numbers"}:
            return "double"
        names = {"integers": "bigint", "numbers": "double", "booleans": "boolean", "structs": "struct", "arrays": "array"}
        return names.get(kinds.pop(), "string") if len(kinds) == 1 else "string"

    def add(self, other: Node) -> None:
        self.kinds.update(other.kinds)
        for step, node in other.below.items():
            self.below.setdefault(step, Node()).add(node)


def schema_tree(kinds: DataFrame) -> Node:
    """The result of ``path_kinds`` as a tree; its root is the documents themselves."""
    root = Node()
    for row in kinds.orderBy("steps").toLocalIterator():
        node = root
        for step in row.steps:
            node = node.below.setdefault(step, Node())
        node.kinds.update({kind: row[kind] for kind in KINDS})
    return root


def paths(root: Node) -> list[tuple[str, str, int]]:
    """(path, data type, values that are not null) of each path, none below one whose kinds mix.

    Keys that hold dots or brackets can give two places the same path; such places count as one.
    """
    merged: dict[str, Node] = {}
    level = [("", root)]
    while level:
        places: dict[str, Node] = {}
        for path, node in level:
            for step, child in node.below.items():
                places.setdefault(path + step if path else step[1:], Node()).add(child)
        for path, node in places.items():
            merged.setdefault(path, Node()).add(node)
        level = [(path, node) for path, node in places.items() if node.data_type in ("struct", "array")]
    return [(path, node.data_type, node.present) for path, node in merged.items()]


def _fields(node: Node) -> list[tuple[str, Node]]:
    """The fields of an object; names that differ only by case are one field, named as most values are."""
    same: dict[str, list[tuple[str, Node]]] = {}
    for step, child in node.below.items():
        if step != ".":
            same.setdefault(step[1:].lower(), []).append((step[1:], child))
    fields = []
    for spellings in same.values():
        field = Node()
        for _, child in spellings:
            field.add(child)
        fields.append((max(spellings, key=lambda s: (s[1].present, s[0]))[0], field))
    return fields


def type_text(node: Node) -> str:
    """The type of a node as a catalog takes it; objects without any key are kept as text."""
    if node.data_type == "array":
        return f"array<{type_text(node.below[ELEMENTS]) if ELEMENTS in node.below else 'string'}>"
    if node.data_type == "struct":
        fields = ", ".join(f"{quote_ident(name)}: {type_text(child)}" for name, child in _fields(node))
        return f"struct<{fields}>" if fields else "string"
    return node.data_type


def columns(root: Node) -> list[tuple[str, str]]:
    """(name, type) of the columns of a table that holds the documents."""
    return [(name, type_text(node)) for name, node in _fields(root)]
