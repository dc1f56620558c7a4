"""A Spark session configured for the shop's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: wall-clock timestamps, adaptive execution with
# skew splitting, and ANSI arithmetic (divisions are guarded explicitly).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shoplytics", extra: dict | None = None) -> SparkSession:
    """Get or create a session with ``JOB_SETTINGS`` applied (plus ``extra``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
