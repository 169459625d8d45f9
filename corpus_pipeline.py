"""From raw documents to training sequences: clean, deduplicate, mix and pack.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe import workspace
from lakepipe.llm import jobs, line_chunks, mixing, near_duplicates, packing, quality

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Fewer words than this are no document, unless text that was taken out elsewhere stays only there.
LEAST_WORDS = 25


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out bad lines; documents that fail or lose too much go."""
    return _documents(quality.clean_documents(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages that stay in another document; of those that lose some, copies with next to nothing left go."""
    left = line_chunks.remove_repeated_chunks(docs, with_keeps=True)
    enough = F.regexp_count("text", F.lit(r"\S+")) >= LEAST_WORDS
    return _documents(left.where((F.col("removed_chunks") == 0) | enough | F.col("keeps_repeated")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each class of near duplicates one document stays."""
    return _documents(near_duplicates.drop_near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Nine tenths of the tokens, each document at most once: what goes comes from sources above their weight."""
    docs = docs.withColumn("domain", jobs.domain_of(F.col("source")))
    return _documents(mixing.mix_sources(docs, jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, budget_share=0.9, max_epochs=1))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(docs, jobs.TOKENIZER, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result but the last is written as Parquet and read again."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = workspace.materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
