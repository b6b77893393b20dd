"""SparkSession configuration tuned for these jobs. The library also works with any session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables are several times larger decompressed, so scale up broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Micro-batches and graph iterations repeat plans, so cache generated code to compile it once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts come from spark-submit."""
    settings = SPARK_CONFIG | (overrides or {})
    return SparkSession.builder.appName("ledgermill").config(map=settings).getOrCreate()
