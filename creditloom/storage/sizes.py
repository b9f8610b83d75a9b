"""Estimate DataFrame sizes from query plan statistics, without executing the query."""

from pyspark.sql import DataFrame, SparkSession

# Below this input size, processing a hot key in a single task is faster than splitting it.
SKEW_THRESHOLD_SETTING = "spark.creditloom.skewThresholdBytes"
_DEFAULT_SKEW_THRESHOLD = 1 << 20

# Maximum on-disk bytes per task. The same rows are over ten times larger in memory.
TASK_BYTES_SETTING = "spark.creditloom.taskBytes"
_DEFAULT_TASK_BYTES = 8 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size of the DataFrame's largest input table, or a very large value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def exceeds_skew_threshold(df: DataFrame) -> bool:
    """Return whether the input is large enough for a hot key to slow down a job."""
    threshold = df.sparkSession.conf.get(
        SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD)
    )
    return estimate_input_bytes(df) > int(threshold)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size, including join fan-out, fits the broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to hold the DataFrame in memory.

    Falls back to the number of shuffle partitions if the input size is unknown.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return shuffle_partitions(spark)
    return (
        input_bytes // int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
        + 1
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
