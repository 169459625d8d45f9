"""The state log of refresh runs: deduplication, failures, resumption, durations.

The log is delivered at least once, late and out of order.  Every report
first drops repeated deliveries (identical rows sharing an ``event_id``) and
then depends only on event times, never on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import redact_api_keys

# The steps of a refresh run, in execution order.
STEPS = ["fetch_page", "crawl_landing", "etl", "crawl_trusted", "create_view", "enrich", "crawl_analytics"]


def dedupe_events(log: DataFrame) -> DataFrame:
    """One row per ``event_id`` (repeated deliveries are identical)."""
    return log.dropDuplicates(["event_id"])


def redacted_messages(events: DataFrame) -> DataFrame:
    """Events with a message, the message's API key values removed."""
    return events.where(F.col("message").isNotNull()).select(
        "event_id", redact_api_keys(F.col("message")).alias("message")
    )


def failures(events: DataFrame) -> DataFrame:
    """Every FAILED event, redacted, with whether a later SUCCEEDED event recovered it."""
    keys = ["run_id", "step", "page_no"]
    done = events.where(F.col("state") == "SUCCEEDED").groupBy(*keys).agg(F.max("event_ts").alias("_done_ts"))
    failed = events.where(F.col("state") == "FAILED")
    cond = [failed[k].eqNullSafe(done[k]) for k in keys]
    joined = failed.join(done, cond, "left")
    return joined.select(
        failed["event_id"],
        failed["run_id"],
        failed["step"],
        failed["page_no"],
        failed["attempt"],
        failed["event_ts"],
        redact_api_keys(failed["message"]).alias("message"),
        F.coalesce(F.col("_done_ts") > failed["event_ts"], F.lit(False)).alias("recovered"),
    )


def resume_points(events: DataFrame) -> DataFrame:
    """For each unfinished run, the step (and for fetching, the page) to restart at.

    Fetching is done once any later step has an event; every other step is
    done when it has a SUCCEEDED event.  The resume page is the lowest page at
    or above the run's lowest logged page without a SUCCEEDED fetch.
    """
    ok = F.col("state") == "SUCCEEDED"
    flags = [F.max(F.when(F.col("step") != "fetch_page", 1).otherwise(0)).alias("done_fetch_page")]
    for step in STEPS[1:]:
        flags.append(F.max(F.when((F.col("step") == step) & ok, 1).otherwise(0)).alias(f"done_{step}"))
    flags.append(F.min("page_no").alias("_lowest"))
    per_run = events.groupBy("run_id").agg(*flags)
    first_open = None
    for step in reversed(STEPS):
        first_open = F.when(F.col(f"done_{step}") == 0, F.lit(step)).otherwise(first_open) if first_open is not None \
            else F.when(F.col(f"done_{step}") == 0, F.lit(step))
    runs = per_run.where(F.col("done_crawl_analytics") == 0).withColumn("resume_step", first_open)

    fetched = events.where((F.col("step") == "fetch_page") & ok & F.col("page_no").isNotNull()).select(
        "run_id", "page_no"
    ).distinct()
    nxt = fetched.select("run_id", (F.col("page_no") + 1).alias("page_no"))
    holes = nxt.join(fetched, ["run_id", "page_no"], "left_anti")
    low = runs.select("run_id", "_lowest")
    lowest_missing = low.join(fetched.withColumnRenamed("page_no", "_lowest"), ["run_id", "_lowest"], "left_anti")
    candidates = holes.join(low, "run_id").where(F.col("page_no") >= F.col("_lowest")).select("run_id", "page_no")
    candidates = candidates.unionByName(lowest_missing.select("run_id", F.col("_lowest").alias("page_no")))
    resume_page = candidates.where(F.col("page_no").isNotNull()).groupBy("run_id").agg(
        F.min("page_no").alias("_page")
    )
    return runs.join(resume_page, "run_id", "left").select(
        "run_id",
        "resume_step",
        F.when(F.col("resume_step") == "fetch_page", F.col("_page")).cast("int").alias("resume_page"),
    )


def step_durations(events: DataFrame) -> DataFrame:
    """Per step: instances and min/mean/max seconds from first STARTED to last SUCCEEDED."""
    keys = ["run_id", "step", "page_no"]
    inst = events.groupBy(*keys).agg(
        F.min(F.when(F.col("state") == "STARTED", F.col("event_ts"))).alias("_start"),
        F.max(F.when(F.col("state") == "SUCCEEDED", F.col("event_ts"))).alias("_end"),
    ).where(F.col("_start").isNotNull() & F.col("_end").isNotNull())
    secs = F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("_end")) / F.lit(1_000_000.0)
    return inst.withColumn("_s", secs).groupBy("step").agg(
        F.count(F.lit(1)).alias("instances"),
        F.min("_s").alias("min_s"),
        F.avg("_s").alias("mean_s"),
        F.max("_s").alias("max_s"),
    )


def latest_state(events: DataFrame) -> DataFrame:
    """Per run, its event with the greatest event time (ties: greatest event id)."""
    best = events.groupBy("run_id").agg(
        F.max(F.struct("event_ts", "event_id", "step", "page_no", "state")).alias("e")
    )
    return best.select("run_id", "e.step", "e.page_no", "e.state", "e.event_ts")
