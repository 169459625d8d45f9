"""Judging URLs: by rules for hosts and paths, and where none fits by trees over lexical features.

Gradient-boosted trees are trained on labelled URLs.  Their features are
lengths, depth, the share of digits, entropy, the number of parameters, and
how often labelled URLs of the same host suffix or first folder are blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled URLs that trees are trained on.
TRAINING_ROWS = 20_000
#: Suffixes and folders are counted in this many groups by their hash, so that the counts stay small.
SUFFIX_GROUPS = 1024


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _by_rules(rules: Sequence[Rule], value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.split(text, "")
    shares = F.transform(F.array_distinct(characters), lambda c: F.size(F.filter(characters, lambda x: x == c)) / F.size(characters))
    return -F.aggregate(shares, F.lit(0.0), lambda total, p: total + p * F.log2(p))


def _group(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(SUFFIX_GROUPS)).cast("int")


def _with_features(urls: DataFrame, rates: DataFrame) -> DataFrame:
    """``urls`` with ``features``; ``rates`` has at most 2 * SUFFIX_GROUPS rows."""
    text, letters = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    for kind in ("suffix", "folder"):
        of_kind = rates.where(F.col("kind") == kind).select(F.col("group").alias(kind), F.col("rate").alias(f"{kind}_rate"), F.col("n").alias(f"{kind}_n"))
        urls = urls.join(F.broadcast(of_kind), kind, "left")
    features = [
        F.length(text),
        F.length("host"),
        F.length("path"),
        F.regexp_count("path", F.lit("/")),
        F.regexp_count("host", F.lit(r"\.")),
        F.regexp_count(text, F.lit("[0-9]")) / letters,
        F.regexp_count(text, F.lit("[^a-zA-Z0-9]")) / letters,
        F.regexp_count(text, F.lit("[?&][^&#]")),
        _entropy(text),
        F.coalesce("suffix_rate", F.lit(0.5)),
        F.log1p(F.coalesce("suffix_n", F.lit(0))),
        F.coalesce("folder_rate", F.lit(0.5)),
    ]
    return urls.withColumn("features", array_to_vector(F.array(*(f.cast("double") for f in features))))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    training_rows: int = TRAINING_ROWS,
    seed: int = 7,
) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    The longest fitting rule decides; for other URLs the trees do.  They learn
    from ``labelled`` (``url`` and ``blocked``, a boolean), by default the URLs
    that rules decide, of which at most about ``training_rows`` are drawn at
    random; suffix counts use all.  If the labelled URLs are all of one kind,
    that is the verdict, and without any it is ``allow``.  A null URL, or one
    without ``://``, has an empty host and path and is judged like others.
    Repeated rows and null ids are judged one by one, other columns are
    ignored, and an empty table gives an empty result.
    """

    def split(urls: DataFrame) -> DataFrame:
        urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
        return urls.withColumns({"suffix": _group(F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)), "folder": _group(F.regexp_extract("path", "^/?[^/]*", 0))})

    urls = split(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    urls = urls.withColumns({"rule": _by_rules(rules, lambda r: r.host + r.path), "decided": _by_rules(rules, lambda r: r.verdict)})
    if labelled is None:
        known = urls.where("decided is not null").withColumn("label", (F.col("decided") == "block").cast("double"))
    else:
        known = split(labelled.select("url", F.col("blocked").cast("double").alias("label")).where("label is not null"))
    known = known.select("url", "host", "path", "suffix", "folder", "label", F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(2)).alias("half"))

    # Counts come from one half and trees from the other, so that no URL tells its own label.
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("group")) for k in ("suffix", "folder"))))
    rates = known.where("half = 0").select(kinds.alias("of"), "label").groupBy("of.kind", "of.group").agg(F.sum("label").alias("blocked"), F.count("*").alias("n"))
    rates = rates.select("kind", "group", "n", ((F.col("blocked") + 1) / (F.col("n") + 2)).alias("rate"))

    numbers = dict(known.where("half = 1").groupBy("label").count().collect())
    if len(numbers) < 2:
        only = "block" if numbers.get(1.0) else "allow"
        judged = urls.withColumn("learned", F.lit(only))
    else:
        share = min(1.0, training_rows / sum(numbers.values()))
        drawn = known.where("half = 1").where(F.pmod(F.xxhash64("url", F.lit(seed + 1)), F.lit(1_000_000)) < share * 1_000_000)
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=seed).fit(_with_features(drawn, rates).select("features", "label"))
        judged = trees.transform(_with_features(urls, rates)).withColumn("learned", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("decided", "learned").alias("verdict"))
