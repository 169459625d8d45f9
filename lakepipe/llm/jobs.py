"""Corpus jobs: each applies one operator to a whole table of a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..sources.tables import read_table
from . import chat, exact, language_crf, lexical_search, line_chunks, mixing, near_duplicates, packing, quality, token_counts, url_filter, warc

#: Vocabulary file, in the folder that TOKENIZER_DIR names, and the length of a training sequence.
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

#: Sources by domain; others belong to "other".
DOMAINS = {
    "web": ["src0", "src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
    "books": ["src10", "src11", "src12", "src13", "src14"],
    "reference": ["src15", "src16", "src17", "src18", "src19"],
}
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {"domain": {"web": 2.0, "other": 0.5}, "lang": {"en": 3.0}}

URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def domain_of(source: Column) -> Column:
    found = F.lit("other")
    for domain, sources in DOMAINS.items():
        found = F.when(source.isin(sources), domain).otherwise(found)
    return found


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), TOKENIZER, SEQUENCE_TOKENS)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with passages that also stand elsewhere taken out of all but one."""
    return line_chunks.remove_repeated_chunks(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many tokens as the corpus has, drawn from domains, languages and sources by weight, in up to four epochs."""
    docs = read_table(spark, tables_dir, "documents").withColumn("domain", domain_of(F.col("source")))
    return mixing.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, budget_share=1.0, max_epochs=4)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and return what reading them back finds."""
    path = workspace.job_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path, "page_id", "url", "html")
    found = warc.read_archives(spark, path)
    return found.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url", "problem"
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays of all with exactly its text."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document its class of near duplicates and how many others are similar to it."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents")).drop("mark")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), TOKENIZER, SEQUENCE_TOKENS)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL, by rule or by what the rules' verdicts teach."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with legal turns, rendered for training."""
    return chat.format_chats(read_table(spark, tables_dir, "conversations"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, and whether cleaning its lines leaves enough of it."""
    return quality.line_quality(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; those whose id's checksum 5 divides are held out from learning, to measure on."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"))
    model = language_crf.learn_languages(docs.where("not held_out"))
    return language_crf.label_languages(docs.select("doc_id", "held_out", "text"), model)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
