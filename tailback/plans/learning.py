"""Machine learning jobs that train on incident history and test on its last week."""

from pyspark.sql import DataFrame, SparkSession

from tailback.models import (
    cluster_chance,
    episode_duration,
    jam_probability,
    missing_delays,
    road_forecast,
    road_groups,
    unknown_types,
)
from tailback.sources.dataset import Dataset
from tailback.sources.stored import publish_table
from tailback.workspace import resolve_output_folder


def learn_missing_delays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict delays for rows with no reported delay."""
    model_folder = f"{resolve_output_folder(spark, output)}/delay_model"
    return missing_delays.predict_delays(
        Dataset(spark, data_dir).history(), model_folder
    )


def classify_unknown_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the most likely type for each incident of unknown type."""
    model_folder = f"{resolve_output_folder(spark, output)}/type_model"
    return unknown_types.classify_incidents(
        Dataset(spark, data_dir).history(), model_folder
    )


def predict_episode_duration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the duration of each new episode from its first report."""
    model_folder = f"{resolve_output_folder(spark, output)}/duration_model"
    return episode_duration.predict_durations(
        Dataset(spark, data_dir).history(), model_folder
    )


def predict_jam_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the jam probability per known hotspot cell and hour for each day of a week."""
    return jam_probability.predict_jams(Dataset(spark, data_dir).history())


def calibrate_cluster_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibrated probability that a route encounters each of its clusters."""
    data = Dataset(spark, data_dir)
    return cluster_chance.calibrate_chances(data.routes(), data.history())


def forecast_road_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road's daily jam delay for one week."""
    return road_forecast.forecast_delays(Dataset(spark, data_dir).history())


def cluster_road_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster roads into four groups by time-of-day congestion profile and publish each group's mean profile."""
    clustered_df = road_groups.cluster_roads(Dataset(spark, data_dir).history())
    publish_table(
        road_groups.mean_profiles(clustered_df),
        f"{resolve_output_folder(spark, output)}/group_profiles",
    )
    return clustered_df.drop("profile")
