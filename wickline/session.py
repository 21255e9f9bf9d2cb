"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session, leaving sizing, storage credentials and the master to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("wickline")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the call site of every column expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Window functions cost far more than their shuffle size suggests, so limit AQE coalescing.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        # A refresh or micro-batch generates more classes than the default cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
