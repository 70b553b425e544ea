"""Impute missing delays with a regression instead of one rate per severity."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tailback.functions.clock import is_weekday
from tailback.functions.incidents import OBSERVED_DATE
from tailback.functions.sql import aliased_columns
from tailback.models.holdout import LOCAL_HOUR, Holdout, save_and_reload
from tailback.operators.rates import compute_delay_rates
from tailback.operators.sizing import broadcast_if_small

FEATURES = {
    "by_severity": "string(severity)",
    "by_type": "string(jam_type)",
    "by_type_and_severity": "concat(jam_type, ' ', severity)",
    "by_time": f"concat({is_weekday(OBSERVED_DATE)}, ' ', {LOCAL_HOUR})",
    "log_length": "ln(delay_length_m)",
}
# Small enough for the normal equation solver, which needs only one pass over the data.
NUM_HASH_FEATURES = 512


def predict_delays(history: DataFrame, model_dir: str) -> DataFrame:
    """Predict missing delays on all dates, plus the test week's reported delays for evaluation.

    The model is linear in the log of the delay per metre, so its effects are multiplicative and it estimates
    the median delay, which minimises absolute error. ``baseline_s`` is the estimate from the per-severity rate.
    """
    holdout = Holdout.of(history)
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    features = hasher.transform(
        history.filter("delay_length_m > 0").select("*", *aliased_columns(**FEATURES))
    )
    is_training = f"delay_time_s > 0 AND {holdout.in_training()}"
    training = features.filter(is_training).selectExpr(
        "*", "ln(delay_time_s / delay_length_m) AS label"
    )
    to_predict = features.filter(f"NOT ({is_training})")
    if training.isEmpty():
        predictions = to_predict.selectExpr("*", "double('-inf') AS prediction")
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training)
        predictions = save_and_reload(model, model_dir).transform(to_predict)
    return predictions.join(
        broadcast_if_small(compute_delay_rates(training)), "severity", "left"
    ).selectExpr(
        "request_time",
        "jam_id",
        "severity",
        "delay_length_m",
        "delay_time_s",
        "delay_per_meter * delay_length_m AS baseline_s",
        "exp(least(prediction, 100)) * delay_length_m AS predicted_s",
    )
