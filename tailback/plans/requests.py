"""Batch processing of the delay service's requests and responses."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators.matching import match_steps
from tailback.operators.observations import Evidence
from tailback.operators.scoring import score_pairs
from tailback.sources import requests as documents
from tailback.sources.dataset import Dataset
from tailback.sources.stored import publish_documents, publish_table
from tailback.workspace import checkpoint_dataframe, resolve_output_folder


def validate_requests(requests: DataFrame, output: str) -> DataFrame:
    """Parse and checkpoint ``requests``, and write the rejected ones to ``rejected_requests`` in ``output``."""
    parsed = checkpoint_dataframe(documents.parse_requests(requests))
    publish_table(
        documents.rejected_requests(parsed).hint("rebalance"),
        f"{output}/rejected_requests",
    )
    return parsed


def publish_responses(
    requests: DataFrame, evidence: Evidence, output: str
) -> DataFrame:
    """Write a JSON response for each accepted request to ``responses`` in ``output``, then read them back."""
    parsed = validate_requests(requests, output)
    matched_pairs = match_steps(documents.extract_matchable_steps(parsed), evidence)
    responses = documents.serialize_responses(
        parsed, score_pairs(matched_pairs, ["request_id"])
    )
    return publish_documents(responses, "request_id", f"{output}/responses")


def answer_route_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish responses to the logged requests and return the clusters they contain."""
    dataset = Dataset(spark, data_dir)
    evidence = Evidence.from_history(dataset.history())
    return documents.parse_response_clusters(
        publish_responses(
            dataset.requests(), evidence, resolve_output_folder(spark, output)
        )
    )


def triage_route_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation status and any rejection reason for each logged request."""
    parsed = validate_requests(
        Dataset(spark, data_dir).requests(), resolve_output_folder(spark, output)
    )
    return documents.get_request_statuses(parsed)


def parse_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged requests into timestamped steps with their vertices."""
    return documents.extract_request_steps(
        documents.parse_requests(Dataset(spark, data_dir).requests())
    )


def export_route_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export planned routes as XML requests. Routes without a departure time are written to ``undated_routes``."""
    routes = Dataset(spark, data_dir).routes()
    output = resolve_output_folder(spark, output)
    publish_table(
        routes.filter("depart_time IS NULL").hint("rebalance"),
        f"{output}/undated_routes",
    )
    exported = publish_documents(
        documents.serialize_requests(routes), "route_id", f"{output}/requests"
    )
    return exported.selectExpr(
        "route_id", "regexp_count(body, '<step>') AS steps", "body"
    )
