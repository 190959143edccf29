"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession


def session_builder(app_name: str = "tastemesh") -> SparkSession.Builder:
    """Return a SparkSession builder with the settings the jobs are tuned for.

    Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are cluster-specific and are
    left to ``spark-submit``. No result depends on the session's time zone.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
