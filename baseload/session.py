"""SparkSession builder tuned for these jobs. Query results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Billing data is skewed toward a few SKUs and payers, so split skewed join partitions even if
    # it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hourly vectors compress well, so a small shuffle partition can still be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Most jobs, and all micro-batches of a stream, start with the same stages. Caching their
    # generated classes lets the JVM JIT-compile them once instead of for every query.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("baseload").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
