"""K-means segmentation of accounts by transaction behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.banking import inflow, outflow
from creditloom.functions.numbers import zero_if_null
from creditloom.operators.frames import filter_dated

NUM_SEGMENTS = 5


def account_measures(transactions: DataFrame) -> DataFrame:
    """Compute each account's mean balance, inflow, outflow and transactions per active month."""
    exprs = {
        "avg_balance": F.col("balance"),
        "avg_inflow": inflow(),
        "avg_outflow": outflow(),
    }
    entries = filter_dated(transactions, "account_id").select(
        "trans_id",
        "account_id",
        F.trunc("date", "month").alias("month"),
        *(expr.alias(name) for name, expr in exprs.items()),
    )
    # collect_set is safe here because its size is bounded by the number of calendar months.
    activity = F.count("*") / F.size(F.collect_set("month"))
    means = [zero_if_null(F.avg(name)).alias(name) for name in exprs]
    return (
        entries.distinct()
        .groupBy("account_id")
        .agg(*means, activity.alias("entries_per_month"))
    )


def segment_accounts(
    measures: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a k-means ``segment`` column to the output of :func:`account_measures`.

    ``measures`` should be materialized. Features are signed-log transformed and standardised so
    that neither their scale nor a few outlier accounts dominate the clustering.
    """
    if measures.isEmpty():
        return measures.withColumn("segment", F.lit(0))
    logs = [
        F.signum(name) * F.log1p(F.abs(name))
        for name in measures.drop("account_id").columns
    ]
    features_df = measures.withColumn("logs", array_to_vector(F.array(*logs)))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=0
    )
    return (
        kmeans.fit(scaled_df).transform(scaled_df).select(*measures.columns, "segment")
    )
