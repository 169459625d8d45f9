"""Reports over the refresh runs' state log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import runlog
from ..sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.dedupe_events(read_table(spark, tables_dir, "run_log"))


def api_key_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged message with API key values removed."""
    return runlog.redacted_messages(_events(spark, tables_dir))


def failed_step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failure in the log, whether later recovered, secrets removed."""
    return runlog.failures(_events(spark, tables_dir))


def lake_refresh_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each unfinished run must resume: step, and page when fetching."""
    return runlog.resume_points(_events(spark, tables_dir))


def step_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration statistics of each refresh step across runs."""
    return runlog.step_durations(_events(spark, tables_dir))

# ---------------------------------------------------------------- reference SQL (DuckDB)

API_KEY_REDACTION_SQL = """
SELECT DISTINCT event_id, regexp_replace(message, 'apiKey=[^&\\s]*', 'apiKey=REDACTED', 'g') AS message
FROM run_log WHERE message IS NOT NULL
"""

_EVENTS_SQL = "SELECT DISTINCT * FROM run_log"

STEP_DURATION_STATS_SQL = f"""
WITH i AS (
  SELECT run_id, step, page_no,
         min(event_ts) FILTER (WHERE state = 'STARTED') AS s,
         max(event_ts) FILTER (WHERE state = 'SUCCEEDED') AS e
  FROM ({_EVENTS_SQL}) GROUP BY run_id, step, page_no
)
SELECT step, count(*) AS instances,
       min(date_diff('microsecond', s, e) / 1e6) AS min_s,
       avg(date_diff('microsecond', s, e) / 1e6) AS mean_s,
       max(date_diff('microsecond', s, e) / 1e6) AS max_s
FROM i WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY step
"""

FAILED_STEP_REPORT_SQL = f"""
WITH ev AS ({_EVENTS_SQL})
SELECT f.event_id, f.run_id, f.step, f.page_no, f.attempt, f.event_ts,
       regexp_replace(f.message, 'apiKey=[^&\\s]*', 'apiKey=REDACTED', 'g') AS message,
       EXISTS (SELECT 1 FROM ev s WHERE s.state = 'SUCCEEDED' AND s.run_id = f.run_id AND s.step = f.step
               AND s.page_no IS NOT DISTINCT FROM f.page_no AND s.event_ts > f.event_ts) AS recovered
FROM ev f WHERE f.state = 'FAILED'
"""

LAKE_REFRESH_RESUME_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
steps AS (SELECT * FROM (VALUES ('fetch_page', 1), ('crawl_landing', 2), ('etl', 3), ('crawl_trusted', 4),
                                ('create_view', 5), ('enrich', 6), ('crawl_analytics', 7)) s(step, k)),
runs AS (SELECT run_id, min(page_no) AS lowest FROM ev GROUP BY run_id),
done AS (
  SELECT r.run_id, s.step, s.k,
    CASE WHEN s.step = 'fetch_page' THEN EXISTS (SELECT 1 FROM ev WHERE ev.run_id = r.run_id AND ev.step <> 'fetch_page')
         ELSE EXISTS (SELECT 1 FROM ev WHERE ev.run_id = r.run_id AND ev.step = s.step AND ev.state = 'SUCCEEDED') END AS ok
  FROM runs r, steps s
),
open AS (SELECT run_id, arg_min(step, k) AS resume_step FROM done WHERE NOT ok GROUP BY run_id),
fetched AS (SELECT DISTINCT run_id, page_no FROM ev WHERE step = 'fetch_page' AND state = 'SUCCEEDED' AND page_no IS NOT NULL),
cand AS (
  SELECT r.run_id, r.lowest AS p FROM runs r WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.run_id = r.run_id AND f.page_no = r.lowest)
  UNION ALL
  SELECT f.run_id, f.page_no + 1 FROM fetched f JOIN runs r USING (run_id)
  WHERE f.page_no >= r.lowest AND NOT EXISTS (SELECT 1 FROM fetched g WHERE g.run_id = f.run_id AND g.page_no = f.page_no + 1)
)
SELECT o.run_id, o.resume_step,
       CAST(CASE WHEN o.resume_step = 'fetch_page' THEN (SELECT min(p) FROM cand WHERE cand.run_id = o.run_id) END AS INTEGER) AS resume_page
FROM open o
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.run_id = o.run_id AND ev.step = 'crawl_analytics' AND ev.state = 'SUCCEEDED')
"""
