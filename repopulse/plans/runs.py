"""Health of load runs and the cost of retries, from the resolved requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import columns as C

PERIOD_START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def run_health(load_runs: DataFrame, resolved: DataFrame, since: dt.datetime = PERIOD_START) -> DataFrame:
    """Per run since ``since``: status, duration, requests, failures, attempts and waits."""
    per_run = resolved.groupBy("run_id").agg(
        F.countDistinct("request_id").alias("requests"),
        F.count_if(F.col("outcome") != "ok").alias("failed_requests"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("wait_seconds").cast("long").alias("wait_seconds"),
    )
    runs = load_runs.where(F.col("started_at") >= F.lit(since).cast("timestamp"))
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        "status",
        "trigger",
        C.seconds_between("started_at", "finished_at").alias("duration_seconds"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("requests", "failed_requests", "attempts", "wait_seconds")],
    )


def fetch_retry_summary(resolved: DataFrame) -> DataFrame:
    """Requests by endpoint and outcome with attempts, waits and rate-limit refusals."""
    return resolved.groupBy("endpoint", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("wait_seconds").cast("long").alias("wait_seconds"),
        F.count_if(F.col("rate_limited")).alias("rate_limited"),
    )
