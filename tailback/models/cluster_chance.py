"""Calibrate the estimate's relative chance into the probability that a route encounters a cluster."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tailback import codes
from tailback.functions.clock import is_weekday, utc_date
from tailback.functions.incidents import IS_JAM, IS_ROADWORK
from tailback.functions.sql import literal
from tailback.models.holdout import Holdout
from tailback.operators.matching import match_steps
from tailback.operators.observations import Evidence
from tailback.operators.scoring import cell_days, incident_days, score_pairs
from tailback.operators.steps import explode_route_steps
from tailback.workspace import checkpoint_dataframe

FEATURES = (
    IS_ROADWORK,
    f"NOT {IS_ROADWORK}",
    IS_JAM,
    f"jam_type = {codes.ACCIDENT}",
    f"jam_type = {codes.LONG_TERM_ROADWORK}",
    f"NOT {is_weekday('depart_date')}",
    f"IF({IS_ROADWORK}, days_ahead / 3, 0)",
    "ln(n_days)",
    "chance / 100",
    "ln(delay_length_m / 1000)",
)
# Precision of the Gaussian prior (L2 regularization) that shrinks coefficients towards 0 when data is scarce.
PRIOR_PRECISION = 5.0

_CLUSTER_KEYS = ["route_id", "jam_type", "cell_x", "cell_y"]


def calibrate_chances(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Return each cluster on the test week's routes with its ``occurred`` label and predicted ``probability``.

    The baseline assumes that jams recur at about their historical rate and that roadwork odds decay over time. A
    logistic regression on the previous week's outcomes corrects it, with more data allowing larger corrections.
    """
    test_split = Holdout.of(history)
    train_split = test_split.a_week_earlier()
    baseline_odds = f"""IF(
        {IS_ROADWORK}, 1 / days_ahead,
        (n_days - 0.5D) / (greatest({train_split.training_days_like('depart_date')} - n_days, 0) + 1.5D))"""
    labelled_df = (
        checkpoint_dataframe(
            _build_labelled_clusters(routes, history, train_split, test_split)
        )
        .selectExpr(
            "*",
            f"datediff(depart_date, {literal(train_split.test_start)}) + 1 AS days_ahead",
            f"ln({baseline_odds}) AS first_guess",
            f"array({', '.join(f'double({feature})' for feature in FEATURES)}) AS features",
            "double(occurred) AS label",
        )
        .withColumn("features", array_to_vector("features"))
    )
    in_test_week = f"depart_date >= {literal(test_split.test_start)}"
    train_df = labelled_df.filter(f"NOT {in_test_week}")
    test_df = labelled_df.filter(in_test_week)
    if train_count := train_df.count():
        regression = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="first_guess",
            fitIntercept=False,
            regParam=PRIOR_PRECISION / train_count,
            tol=1e-3,
        )
        predictions = regression.fit(train_df).transform(test_df)
    else:
        predictions = test_df.selectExpr(
            "*", "1 / (1 + exp(-first_guess)) AS prediction"
        )
    return predictions.selectExpr(
        *_CLUSTER_KEYS, "chance", "occurred", "prediction AS probability"
    )


def _build_labelled_clusters(
    routes: DataFrame, history: DataFrame, train_split: Holdout, test_split: Holdout
) -> DataFrame:
    """Score both weeks' routes on prior history and label each cluster by whether it occurred on the departure date."""
    route_keys = ["route_id", "depart_date"]
    holdout_routes = routes.filter(
        f"{train_split.in_test_week('depart_time')} OR {test_split.in_test_week('depart_time')}"
    )
    steps = explode_route_steps(
        holdout_routes.selectExpr("*", f"{utc_date('depart_time')} AS depart_date"),
        route_keys,
    )
    feature_evidence = Evidence.from_history(history.filter(train_split.in_training()))
    label_evidence = Evidence.from_history(history).only(
        f"NOT {train_split.in_training()}"
    )
    observed_clusters = cell_days(
        incident_days(
            match_steps(steps, label_evidence).filter("observed_date = depart_date")
        )
    )
    return (
        score_pairs(match_steps(steps, feature_evidence), route_keys)
        .join(
            observed_clusters.selectExpr(*_CLUSTER_KEYS, "true AS occurred"),
            _CLUSTER_KEYS,
            "left",
        )
        .fillna(False, ["occurred"])
    )
