"""Run-health jobs over the job-run log under a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import health
from tidemart.sources.tables import read_table

MONITOR_AS_OF = "2026-01-01 00:00:00"
QUALITY_SCORE = 99.5


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")


def recent_runs(spark: SparkSession, root: str, as_of: str = MONITOR_AS_OF) -> DataFrame:
    """Runs last updated in the 24 hours up to ``as_of``, in their latest state."""
    return health.runs_in_window(_runs(spark, root), as_of, 24)


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run counts by status and success rate per job and start day."""
    states = health.run_states(_runs(spark, root)).withColumn("run_date", F.to_date("run_start"))
    return health.status_counts(states, ["job_name", "run_date"]).select(
        "job_name", "run_date", "total_runs", "succeeded", "failed", "in_progress", "cancelled", "success_rate")


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs with a short message for alerts."""
    return health.failed_runs(health.run_states(_runs(spark, root)))


def long_running_runs(spark: SparkSession, root: str, as_of: str = MONITOR_AS_OF) -> DataFrame:
    """In-progress runs of the last 24 hours running longer than 30 minutes."""
    return health.long_running_runs(_runs(spark, root), as_of)


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Whole minutes from start to end of every finished run."""
    return health.run_durations(health.run_states(_runs(spark, root)))


def run_health_report(spark: SparkSession, root: str, as_of: str = MONITOR_AS_OF,
                      score: float = QUALITY_SCORE, force: bool = False) -> DataFrame:
    """One monitor cycle's verdict as a single row."""
    return health.health_report(_runs(spark, root), as_of, score, force)


# DuckDB statements of the same results, over the raw tables registered as views.
_STATES_AS_OF = """
WITH s AS (SELECT DISTINCT * FROM job_runs WHERE last_updated <= TIMESTAMP '2026-01-01 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY last_updated DESC) AS rn FROM s)
"""
_STATES_ALL = """
WITH s AS (SELECT DISTINCT * FROM job_runs),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY last_updated DESC) AS rn FROM s)
"""

RECENT_RUNS_SQL = _STATES_AS_OF + """
SELECT run_id, job_name, status, message, run_start, run_end, last_updated FROM r
WHERE rn = 1 AND last_updated >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 24 HOUR
"""

RUN_STATUS_SUMMARY_SQL = _STATES_ALL + """
SELECT job_name, CAST(run_start AS DATE) AS run_date, count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'InProgress') AS in_progress,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       round_even(100.0 * count(*) FILTER (WHERE status = 'Succeeded') / count(*), 1) AS success_rate
FROM r WHERE rn = 1 GROUP BY 1, 2
"""

FAILED_RUNS_SQL = _STATES_ALL + """
SELECT run_id, job_name, run_start,
       CASE WHEN message IS NULL THEN 'Unknown error' ELSE substr(message, 1, 100) END AS message_excerpt
FROM r WHERE rn = 1 AND status = 'Failed'
"""

RUN_DURATIONS_SQL = _STATES_ALL + """
SELECT run_id, job_name, status, CAST(floor(epoch_us(run_end - run_start) / 60000000.0) AS BIGINT) AS duration_minutes
FROM r WHERE rn = 1 AND run_end IS NOT NULL
"""

LONG_RUNNING_RUNS_SQL = _STATES_AS_OF + """
, w AS (SELECT *, epoch_us(TIMESTAMP '2026-01-01 00:00:00' - coalesce(run_end, run_start)) AS us FROM r
        WHERE rn = 1 AND last_updated >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 24 HOUR
          AND status = 'InProgress')
SELECT run_id, job_name, round_even(us / 60000000.0, 2) AS duration_minutes FROM w WHERE us > 30 * 60000000
"""
