"""SparkSession builder with the recommended configuration for these jobs.

The settings only affect performance; the jobs return the same results in any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The jobs run unattended, so the Spark UI isn't needed.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached intermediate results.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Text cells compress so well that even a file of a few megabytes is worth several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording a Python call site for every Column slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "regionmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
