"""Cluster roads by their hourly distribution of jams."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tailback.functions.incidents import HAS_ROAD, IS_JAM
from tailback.functions.sql import aliased_columns
from tailback.models.holdout import LOCAL_HOUR
from tailback.workspace import checkpoint_dataframe

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2)


def cluster_roads(
    history: DataFrame, num_clusters: int = 4, min_observations: int = 30
) -> DataFrame:
    """Return the ``profile`` (share of jams by local hour) and k-means ``group_no`` of each road with enough jams."""
    hourly_counts = (
        f"array({', '.join(f'count_if(hour = {hour})' for hour in range(24))})"
    )
    roads = checkpoint_dataframe(
        history.filter(
            f"{IS_JAM} AND {HAS_ROAD} AND longitude >= -180 AND longitude <= 180"
        )
        .selectExpr("road", f"{LOCAL_HOUR} AS hour")
        .groupBy("road")
        .agg(*aliased_columns(observations="count(*)", counts=hourly_counts))
        .filter(f"observations >= {min_observations}")
        .selectExpr(
            "road",
            "observations",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, count -> count / observations) AS profile",
        )
    )
    if roads.isEmpty():
        return roads.selectExpr("*", "0 AS group_no")
    features = roads.withColumn("features", array_to_vector("profile"))
    models = [
        KMeans(k=num_clusters, seed=seed, predictionCol="group_no").fit(features)
        for seed in SEEDS
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def mean_profiles(clustered_roads: DataFrame) -> DataFrame:
    """Compute each cluster's mean share of jams per local hour."""
    shares = clustered_roads.selectExpr(
        "group_no", "posexplode(profile) AS (local_hour, share)"
    )
    return shares.groupBy("group_no", "local_hour").agg(
        *aliased_columns(roads="count(*)", mean_share="avg(share)")
    )
