"""SparkSession builder with settings tuned for the jobs, which also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # By default, per-group sketches fall back to sort-based aggregation at 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A single feature build generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and isolation would make each stream compile its own classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Data is small in local mode, so use small file splits and small per-task memory allocations.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn1500m -XX:MetaspaceSize=512m"
        " -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, locally if ``local_cores`` is set, else on the configured master."""
    builder = SparkSession.builder.appName("creditloom").config(map=DEFAULT_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
