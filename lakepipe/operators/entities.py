"""Rule-based named-entity detection, compiled into JVM column expressions.

A rule is ``(rule_id, lang, category, pattern, score)``: every
non-overlapping match of ``pattern`` (a Java regular expression; ``(?i)``
makes it case-insensitive, Unicode-aware) in a text is an entity with the
rule's category as its Type and the rule's score.  Rules are a small, fixed
configuration table: they are read to the driver once (with a size check)
and turned into one literal-pattern expression each, so every regex is
compiled once per task and the whole detector stays inside whole-stage
code generation, with no Python worker and no shuffle.

Match offsets are 0-based code-point positions, counted in blocks of matches
so that the work grows in proportion to their number.  They come from the text
pieces between matches (``split`` on the same pattern), whose lengths are
summed alongside the matches.  A pattern that can match the empty string
is rejected: Java's split drops a leading empty piece, which would shift
offsets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.entities import confident, reshape

# Largest rule table accepted; rules become one expression each.
MAX_RULES = 10_000

# Matches whose offsets are counted together.
BLOCK = 256

_MATCH_TYPE = "array<struct<rule_id:bigint,begin:int,end:int,text:string,type:string,score:double>>"


@dataclass(frozen=True)
class EntityRule:
    rule_id: int
    lang: str | None
    category: str
    pattern: str
    score: float


def load_rules(rules: DataFrame, langs: tuple[str | None, ...] | None = None) -> list[EntityRule]:
    """Enabled rules in rule_id order; ``langs`` keeps rules of those languages (None = any)."""
    enabled = rules.where(F.col("enabled") == F.lit(True))
    n = enabled.count()
    if n > MAX_RULES:
        raise ValueError(f"{n} enabled entity rules; at most {MAX_RULES} are supported")
    out = []
    for r in enabled.orderBy("rule_id").collect():
        if langs is not None and r["lang"] not in langs:
            continue
        if re.fullmatch(r["pattern"].replace("(?i)", ""), "") is not None:
            raise ValueError(f"entity rule {r['rule_id']} can match empty text")
        out.append(EntityRule(r["rule_id"], r["lang"], r["category"], r["pattern"], float(r["score"])))
    return out


def _java_pattern(pattern: str) -> str:
    # UNICODE_CASE: with (?i), letters outside ASCII also match case-insensitively.
    return "(?u)" + pattern


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def rule_matches(text: Column, rule: EntityRule) -> Column:
    """Every match of one rule in ``text`` with its code-point offsets."""
    pat = _java_pattern(rule.pattern)
    start = F.struct(F.lit(0).alias("pos"), F.array().cast(_MATCH_TYPE).alias("acc"))
    starts = F.struct(F.lit(0).alias("pos"), F.array().cast("array<int>").alias("acc"))

    def step(state, piece):
        begin = state["pos"] + F.length(piece["g"])
        end = begin + F.length(piece["m"])
        found = F.struct(
            F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
            begin.alias("begin"),
            end.alias("end"),
            piece["m"].alias("text"),
            F.lit(rule.category).alias("type"),
            F.lit(rule.score).cast("double").alias("score"),
        )
        return F.struct(end.alias("pos"), F.array_append(state["acc"], found).alias("acc"))

    def in_blocks(pieces: Column) -> Column:
        # Appending copies an array, so each block has its own, with positions from the block's start.
        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda b: F.aggregate(F.slice(pieces, b * BLOCK + 1, BLOCK), start, step))
        return _let(blocks, lambda b: _let(F.aggregate(b, starts, begin_next, lambda s: s["acc"]), lambda at: F.flatten(F.transform(b, lambda x, i: moved(x["acc"], F.get(at, i))))))

    def begin_next(state, block):
        return F.struct((state["pos"] + block["pos"]).alias("pos"), F.array_append(state["acc"], state["pos"]).alias("acc"))

    def moved(found, by):
        return F.transform(found, lambda m: m.withField("begin", m["begin"] + by).withField("end", m["end"] + by))

    def placed(matches):
        pieces = F.arrays_zip(F.slice(F.split(text, pat, -1), 1, F.size(matches)).alias("g"), matches.alias("m"))
        return _let(pieces, lambda p: F.when(F.size(p) > BLOCK, in_blocks(p)).otherwise(F.aggregate(p, start, step, lambda s: s["acc"])))

    # A split compiles its pattern for every text, so only texts with a match are split.
    none = F.array().cast(_MATCH_TYPE)
    found = _let(F.regexp_extract_all(text, F.lit(pat), 0), lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(none))
    return F.when(F.length(text) > 0, found).otherwise(none)


def detect_entities(text: Column, rules: list[EntityRule], lang: Column | None = None) -> Column:
    """All matches of all rules, in rule order then text order; never null.

    When ``lang`` is given, a rule with a language applies only to texts of
    that language; rules without one apply to all.
    """
    parts = []
    for rule in rules:
        m = rule_matches(text, rule)
        if lang is not None and rule.lang is not None:
            m = F.when(lang == F.lit(rule.lang), m).otherwise(F.array().cast(_MATCH_TYPE))
        parts.append(m)
    if not parts:
        return F.array().cast(_MATCH_TYPE)
    found = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.when(text.isNotNull(), found).otherwise(F.array().cast(_MATCH_TYPE))


def as_detector_entities(found: Column) -> Column:
    """Matches in the detector's shape: ``array<struct<Text, Type, Score>>``."""
    return F.transform(
        found, lambda e: F.struct(e["text"].alias("Text"), e["type"].alias("Type"), e["score"].alias("Score"))
    )


_TEXT_TYPE = "array<struct<Text:string,Type:string,Score:double>>"


def detect_texts(text: Column, rules: list[EntityRule]) -> Column:
    """Matched texts of all rules as ``array<struct<Text, Type, Score>>``, no offsets.

    Same order as ``detect_entities`` (rule order, then text order) with one
    regex scan per rule instead of two.
    """
    def tagged(rule: EntityRule) -> Column:
        category, score = F.lit(rule.category), F.lit(rule.score).cast("double")
        return F.transform(
            F.regexp_extract_all(text, F.lit(_java_pattern(rule.pattern)), 0),
            lambda m: F.struct(m.alias("Text"), category.alias("Type"), score.alias("Score")),
        )

    parts = [tagged(rule) for rule in rules]
    if not parts:
        return F.array().cast(_TEXT_TYPE)
    found = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.when(F.length(text) > 0, found).otherwise(F.array().cast(_TEXT_TYPE))


def enrich(
    rows: DataFrame, rules: list[EntityRule], text_col: str, out_col: str = "entities", threshold: float = 0.5
) -> DataFrame:
    """Attach confident, reshaped rule entities of ``text_col`` to every row.

    Every match of a rule carries the rule's score, so rules scoring at or
    below the threshold are not run at all.
    """
    kept = [r for r in rules if r.score > threshold]
    found = detect_texts(F.col(text_col), kept)
    return rows.withColumn(out_col, reshape(confident(found, threshold)))
