"""Run health over the job-run log.

The log holds one row per poll of a run; a run's state is its row with the
greatest ``last_updated`` (optionally up to an ``as_of`` time). Everything
here is a filter or an aggregate over that table, so it scales with the log
instead of looping over runs on one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = ["run_id", "job_name", "status", "message", "run_start", "run_end", "last_updated"]
COUNTED_STATUSES = {"succeeded": "Succeeded", "failed": "Failed", "in_progress": "InProgress",
                    "cancelled": "Cancelled"}
MESSAGE_EXCERPT_CHARS = 100
DEFAULT_FAILURE_MESSAGE = "Unknown error"
LONG_RUN_MINUTES = 30
QUALITY_REPORT_BELOW = 95


def run_states(runs: DataFrame, as_of=None) -> DataFrame:
    """Each run's latest row (up to ``as_of`` when given); exact repeats collapse."""
    rows = runs
    if as_of is not None:
        rows = rows.where(F.col("last_updated") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = F.max_by(F.struct(*RUN_COLUMNS[1:]), "last_updated")
    return (rows.groupBy("run_id").agg(latest.alias("s"))
            .select("run_id", *[F.col("s")[c].alias(c) for c in RUN_COLUMNS[1:]]))


def runs_in_window(runs: DataFrame, as_of, hours_back: int = 24) -> DataFrame:
    """Runs whose state was last updated within ``hours_back`` hours up to ``as_of``."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {int(hours_back)} HOURS")
    return run_states(runs, as_of).where(F.col("last_updated").between(start, end))


def _rate(succeeded: Column, total: Column) -> Column:
    return F.bround(F.try_divide(succeeded * 100.0, total), 1).cast("double")


def status_counts(states: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Total runs, counts of the four tracked statuses and the success rate."""
    counts = [F.count_if(F.col("status") == v).alias(k) for k, v in COUNTED_STATUSES.items()]
    agg = states.groupBy(*by).agg(F.count("*").alias("total_runs"), *counts)
    return agg.withColumn("success_rate", _rate(F.col("succeeded"), F.col("total_runs")))


def failed_runs(states: DataFrame) -> DataFrame:
    """Failed runs with the first 100 characters of the message."""
    excerpt = F.when(F.col("message").isNull(), F.lit(DEFAULT_FAILURE_MESSAGE)).otherwise(
        F.substring("message", 1, MESSAGE_EXCERPT_CHARS))
    return (states.where(F.col("status") == "Failed")
            .select("run_id", "job_name", "run_start", excerpt.alias("message_excerpt")))


def _long_running(as_of, threshold_minutes: int) -> tuple[Column, Column]:
    """(is long running, elapsed minutes) of a run state at ``as_of``: in
    progress and strictly over the threshold, timed from ``run_end`` when
    set, else from ``run_start``."""
    now = F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp"))
    since = F.unix_micros(F.coalesce("run_end", "run_start").cast("timestamp"))
    elapsed = now - since
    flag = (F.col("status") == "InProgress") & (elapsed > threshold_minutes * 60_000_000)
    return flag, elapsed / F.lit(60_000_000.0)


def long_running_runs(runs: DataFrame, as_of, threshold_minutes: int = LONG_RUN_MINUTES,
                      hours_back: int = 24) -> DataFrame:
    """In-progress runs of the window that have run longer than the threshold."""
    flag, minutes = _long_running(as_of, threshold_minutes)
    return (runs_in_window(runs, as_of, hours_back).where(flag)
            .select("run_id", "job_name", F.bround(minutes, 2).cast("double").alias("duration_minutes")))


def run_durations(states: DataFrame) -> DataFrame:
    """Whole minutes from start to end of each finished run."""
    return (states.where(F.col("run_end").isNotNull())
            .select("run_id", "job_name", "status",
                    F.timestamp_diff("MINUTE", "run_start", "run_end").cast("bigint").alias("duration_minutes")))


def health_report(runs: DataFrame, as_of, score: float, force: bool = False, hours_back: int = 24,
                  threshold_minutes: int = LONG_RUN_MINUTES) -> DataFrame:
    """One row: the window's status counts, long runs, severity and whether
    to send a report. Delivering it is left to the caller."""
    flag, _ = _long_running(as_of, threshold_minutes)
    states = runs_in_window(runs, as_of, hours_back).withColumn("_long", flag)
    counts = [F.count_if(F.col("status") == v).alias(k) for k, v in COUNTED_STATUSES.items()]
    summary = states.agg(F.count("*").alias("total_runs"), *counts,
                         F.count_if("_long").alias("long_running"))
    severity = (F.when(F.col("failed") > 0, "danger").when(F.col("long_running") > 0, "warning")
                .otherwise("good"))
    send = (severity != "good") | F.lit(score < QUALITY_REPORT_BELOW) | F.lit(bool(force))
    return summary.select("total_runs", "succeeded", "failed", "in_progress", "cancelled",
                          _rate(F.col("succeeded"), F.col("total_runs")).alias("success_rate"),
                          "long_running", severity.alias("severity"), send.alias("send_report"))
