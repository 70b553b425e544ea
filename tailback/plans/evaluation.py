"""Backtesting, sensitivity analysis and parameter tuning for the delay estimate."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import evaluation, tuning
from tailback.operators.observations import Evidence
from tailback.sources.dataset import Dataset
from tailback.sources.stored import publish_table
from tailback.workspace import checkpoint_dataframe, resolve_output_folder


def backtest_route_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare predicted and observed route delays for the last week of history and publish daily error metrics."""
    data = Dataset(spark, data_dir)
    backtest_df = checkpoint_dataframe(
        evaluation.backtest(data.routes(), data.history())
    )
    publish_table(
        evaluation.daily_errors(backtest_df),
        f"{resolve_output_folder(spark, output)}/daily_errors",
    )
    return backtest_df.selectExpr(
        "route_id", "predicted_s", "observed_s", "observed_incidents"
    )


def estimate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's expected delay for two time bands and six chance thresholds."""
    data = Dataset(spark, data_dir)
    return evaluation.analyze_sensitivity(
        data.routes(), Evidence.from_history(data.history())
    )


def tune_estimate_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of time band, cell size, weekday factors and chance threshold by backtest error."""
    data = Dataset(spark, data_dir)
    return tuning.tune_settings(data.routes(), data.history())
