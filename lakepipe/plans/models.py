"""Training, applying and measuring the entity taggers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..functions.entities import confident
from ..operators import sequence_tagger, tagger
from ..schemas import TRUSTED_SCHEMA
from ..sources import landing
from ..sources.tables import read_table

log = logging.getLogger(__name__)

HOLDOUT_PERCENT = 20


def split_requests(detector: DataFrame, holdout_percent: int = HOLDOUT_PERCENT) -> tuple[DataFrame, DataFrame]:
    """A deterministic train / held-out split by hashed request id."""
    bucket = F.pmod(F.xxhash64("request_id"), F.lit(100))
    return detector.where(bucket >= holdout_percent), detector.where(bucket < holdout_percent)


def evaluate(spark: SparkSession, heldout: DataFrame, model_path: str) -> DataFrame:
    """Micro precision and recall of the tagger against recorded confident entities."""
    requests = heldout.where(F.col("text").isNotNull() & F.col("entities").isNotNull()).select(
        "request_id", "text", "entities"
    )
    tagged = tagger.tag_frame(requests.select("request_id", "text"), "text", model_path, "predicted")
    truth = requests.select("request_id", F.explode(confident(F.col("entities"))).alias("e")).select(
        "request_id", F.col("e.Text").alias("t"), F.col("e.Type").alias("y")
    ).distinct()
    pred = tagged.select("request_id", F.explode("predicted").alias("e")).select(
        "request_id", F.col("e.Text").alias("t"), F.col("e.Type").alias("y")
    ).distinct()
    hit = truth.join(pred, ["request_id", "t", "y"]).count()
    n_truth, n_pred = truth.count(), pred.count()
    precision = hit / n_pred if n_pred else 0.0
    recall = hit / n_truth if n_truth else 0.0
    return spark.createDataFrame([(precision, recall, n_truth, n_pred)],
                                 "precision double, recall double, truth bigint, predicted bigint")


def entity_tagger_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the lexicon tagger on 80% of the recorded answers; returns the lexicon.

    The held-out 20% measures it; precision and recall are logged.
    """
    detector = read_table(spark, tables_dir, "detector_output")
    train, heldout = split_requests(detector)
    path = f"{workspace.job_dir(spark, 'tagger')}/models/entity_lexicon"
    tagger.train_lexicon(train).write.mode("overwrite").parquet(path)
    metrics = evaluate(spark, heldout, path).first()
    log.info("entity tagger held-out precision %.3f recall %.3f", metrics["precision"], metrics["recall"])
    return spark.read.parquet(path)


def entity_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every trusted product name with a trained tagger (loaded once per worker)."""
    detector = read_table(spark, tables_dir, "detector_output")
    path = f"{workspace.job_dir(spark, 'tagger_scoring')}/models/entity_lexicon"
    tagger.train_lexicon(detector).write.mode("overwrite").parquet(path)
    rows = landing.typed_json_scan(read_table(spark, tables_dir, "landing_lines").select("line_id", "value"),
                                   TRUSTED_SCHEMA, keep=("line_id",)).select("line_id", "sku", "name")
    return tagger.tag_frame(rows, "name", path)


def evaluate_on_new_texts(answers: DataFrame, model_path: str) -> DataFrame:
    """Train the sequence tagger on all runs but the latest and compare it with the answers to texts that only the latest has.

    ``answers`` holds ``run_id``, ``responded_at``, ``text`` and ``entities``.
    One row per category and ``seen``, whether earlier runs had such a
    mention: the confident mentions in the new texts, those that the tagger
    predicted, and how many of these are correct in category and place.
    The trained tagger stays in ``model_path``.
    """
    spark = answers.sparkSession
    last = answers.agg(F.max(F.struct("responded_at", "run_id")).alias("last")).select("last.run_id").first().run_id
    is_last = F.col("run_id").eqNullSafe(F.lit(last))
    training = answers.where(~is_last)
    sequence_tagger.train(training, model_path)

    new = answers.groupBy("text").agg(F.min(is_last).alias("only_last")).where("only_last").select("text")
    place = ["text", "category", "begin_offset", "end_offset"]
    truth = sequence_tagger.mentions_of(answers.where(is_last)).where("confident").join(new, "text", "left_semi").drop("confident")
    known = spark.read.parquet(f"{model_path}/confidence").where("confident > 0").select("category", "mention", F.lit(True).alias("known"))

    def grouped(mentions: DataFrame):
        return mentions.join(known, ["category", "mention"], "left").groupBy("category", F.coalesce("known", F.lit(False)).alias("seen"))

    predicted = sequence_tagger.tag(new, model_path).join(truth.select(*place).distinct().withColumn("hit", F.lit(1)), place, "left")
    counts = grouped(truth).agg(F.count("*").alias("mentions"))
    found = grouped(predicted).agg(F.count("*").alias("predicted"), F.count("hit").alias("correct"))
    zero = [F.coalesce(name, F.lit(0)).alias(name) for name in ("predicted", "correct")]
    return counts.join(found, ["category", "seen"], "left").select("category", "seen", "mentions", *zero)


def entity_tagger_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a tagger trained on recorded answers replaces the detector on names it never saw."""
    answers = read_table(spark, tables_dir, "detector_output").where("length(text) > 0 AND entities IS NOT NULL AND error_code IS NULL")
    answers = answers.select("run_id", "responded_at", "text", "entities")
    return evaluate_on_new_texts(answers, f"{workspace.job_dir(spark, 'sequence_tagger')}/models/entities")
