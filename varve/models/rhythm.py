"""K-means clustering of hosts by their day-of-week visitor distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.sources.workspace import materialize

_SATURDAY = 5


def build_weekly_profiles(
    daily_visitors: DataFrame, min_visitor_days: int = 20
) -> DataFrame:
    """Build a weekly traffic profile for each host with at least ``min_visitor_days``.

    Returns total ``visitor_days``, ``weekend_share`` and day-of-week ``shares``, Monday first.
    """
    weekday = F.weekday("day")
    total = F.sum("visitors")

    def visitor_share(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("visitors")).otherwise(0)) / total

    return (
        daily_visitors.groupBy("host")
        .agg(
            total.alias("visitor_days"),
            visitor_share(weekday >= _SATURDAY).alias("weekend_share"),
            F.array(*(visitor_share(weekday == index) for index in range(7))).alias(
                "shares"
            ),
        )
        .filter(F.col("visitor_days") >= min_visitor_days)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 3, num_runs: int = 3
) -> DataFrame:
    """Replace each host's ``shares`` with its k-means ``cluster``.

    A single initialization can waste a cluster on a few outliers, so this fits ``num_runs`` models
    with different seeds and uses the one with the lowest training cost.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0)).drop("shares")
    features_df = profiles.withColumn("features", array_to_vector("shares"))
    kmeans = KMeans(k=num_clusters, predictionCol="cluster", maxIter=100, tol=1e-5)
    models = (kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("shares", "features")
