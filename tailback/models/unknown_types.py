"""Classify incidents whose type the feed reports as unknown."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tailback import codes
from tailback.functions.sql import array_of, literal, aliased_columns, is_in
from tailback.models.holdout import Holdout, save_and_reload
from tailback.operators.lifecycles import identified
from tailback.workspace import checkpoint_dataframe

KNOWN_TYPES = (codes.JAM, codes.ROADWORK, codes.ACCIDENT, codes.LONG_TERM_ROADWORK)
INPUT_COLUMNS = ("description", "cause", "severity", "delay_length_m", "delay_time_s")
NUM_HASH_FEATURES = 2**13

_WORDS = f"""regexp_extract_all(lower(coalesce(report.description, '')), {literal(r"[\p{L}\p{N}]+")}, 0)"""
_ATTRIBUTE_TOKENS = """array(
    concat('cause=', coalesce(report.cause, '')),
    concat('severity=', report.severity),
    concat('length=', floor(2 * log2(greatest(report.delay_length_m, 1)))),
    concat_ws(' ', 'rate=', string(report.severity),
        string(floor(2 * log2(try_divide(report.delay_time_s, report.delay_length_m))))))"""


def classify_incidents(history: DataFrame, model_dir: str) -> DataFrame:
    """Predict the type of every unknown incident, plus the test week's labelled incidents for evaluation.

    Naive Bayes trains in one pass on the description, cause and numeric fields of each incident's first report.
    """
    holdout = Holdout.of(history)
    role = f"""CASE
        WHEN {is_in('given_type', codes.UNKNOWN_TYPES)} THEN 'unknown'
        WHEN {is_in('given_type', KNOWN_TYPES)} THEN IF({holdout.in_training('first_seen')}, 'training', 'test') END"""
    first_reports = (
        identified(history)
        .groupBy("incident_id")
        .agg(
            *aliased_columns(
                first_seen="min(request_time)",
                given_type="min(struct(request_time, jam_type)).jam_type",
                report=f"min(struct(request_time, description IS NULL, {', '.join(INPUT_COLUMNS)}))",
            )
        )
    )
    tokens = f"concat(array_distinct({_WORDS}), {_ATTRIBUTE_TOKENS})"
    incidents = checkpoint_dataframe(
        first_reports.selectExpr(
            "* EXCEPT (report)", f"{role} AS role", f"{tokens} AS tokens"
        )
    )
    incidents = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(incidents)
    training = incidents.filter("role = 'training'")
    to_predict = incidents.filter("role <> 'training'")

    training_types = sorted(training.selectExpr("collect_set(given_type)").first()[0])
    output_columns = ["incident_id", "role", "first_seen", "given_type"]
    if not training_types:
        return to_predict.selectExpr(
            *output_columns,
            f"{codes.JAM} AS predicted_type",
            f"{literal(1 / len(KNOWN_TYPES))} AS confidence",
        )
    labelled = training.selectExpr(
        "features",
        f"array_position({array_of(training_types)}, given_type) - 1 AS label",
    )
    model = save_and_reload(NaiveBayes(smoothing=0.01).fit(labelled), model_dir)
    return (
        model.transform(to_predict)
        .withColumn("shares", vector_to_array("probability"))
        .selectExpr(
            *output_columns,
            f"{array_of(training_types)}[int(prediction)] AS predicted_type",
            "array_max(shares) AS confidence",
        )
    )
