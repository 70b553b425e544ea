"""Road-level reports."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import roads
from tailback.sources.dataset import Dataset


def unify_road_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a road name to its canonical spelling."""
    return roads.build_road_name_mapping(Dataset(spark, data_dir).history())


def road_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's mean, median and 90th-percentile jam delay by day of the week and hour."""
    return roads.build_weekly_profile(Dataset(spark, data_dir).history())


def worst_roads_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five roads by total delay for each polled region and week."""
    dataset = Dataset(spark, data_dir)
    return roads.rank_worst_roads(dataset.history(), dataset.regions())


def road_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a road's total delay was far above its trailing two-week baseline."""
    return roads.detect_delay_anomalies(Dataset(spark, data_dir).history())


def roads_jammed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute jam co-occurrence for pairs of roads within each polled region."""
    dataset = Dataset(spark, data_dir)
    return roads.compute_jam_cooccurrence(dataset.history(), dataset.regions())
