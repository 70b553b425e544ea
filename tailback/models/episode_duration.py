"""Predict an episode's duration from the incident's first report."""

from pyspark.sql import DataFrame

from tailback.functions.sql import literal, aliased_columns
from tailback.models.holdout import Holdout
from tailback.operators.lifecycles import episodes
from tailback.sources.stored import publish_table
from tailback.workspace import checkpoint_dataframe

# Ordered from most to least predictive. Groups with too few episodes fall back to the next coarser rollup level.
FEATURES = ("first_type", "first_severity")
MIN_EPISODES = 15


def predict_durations(history: DataFrame, model_dir: str) -> DataFrame:
    """Predict the duration of each episode that starts in the test week.

    The model is a lookup table of median durations by initial type and severity, since the median minimises
    absolute error. ``baseline_s`` is the median of all training episodes.
    """
    holdout = Holdout.of(history)
    all_episodes = checkpoint_dataframe(
        episodes(history).select(
            "incident_id", "started_at", "ended_at", "duration_s", *FEATURES
        )
    )
    training = all_episodes.filter(holdout.in_training("ended_at"))
    medians = training.rollup(*FEATURES).agg(
        *aliased_columns(
            depth=f"{len(FEATURES)} - bit_count(grouping_id())",
            episodes="count(*)",
            median_s="percentile_approx(duration_s, 0.5)",
        )
    )
    model = publish_table(
        medians.filter(f"episodes >= {MIN_EPISODES} AND depth > 0"), model_dir
    )

    baseline = f"bigint({literal(lower_median(training, 'duration_s'))})"
    test_episodes = all_episodes.filter(holdout.in_test_week("started_at"))
    depths = range(len(FEATURES), 0, -1)
    for depth in depths:
        level_medians = model.filter(f"depth = {depth}").selectExpr(
            *FEATURES[:depth], f"median_s AS median_{depth}"
        )
        test_episodes = test_episodes.join(
            level_medians, list(FEATURES[:depth]), "left"
        )
    median_columns = ", ".join(f"median_{depth}" for depth in depths)
    return test_episodes.selectExpr(
        "incident_id",
        "started_at",
        "duration_s",
        f"{baseline} AS baseline_s",
        f"double(coalesce({median_columns}, baseline_s)) AS predicted_s",
    )


def lower_median(df: DataFrame, column: str) -> int | None:
    """Return the exact median of a column of whole seconds, using the lower middle value for an even count.

    Tasks keep one count per distinct value, so aggregation state is bounded by the time span, not the row count.
    """
    median = df.selectExpr(
        f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})"
    ).first()[0]
    return None if median is None else int(median)
