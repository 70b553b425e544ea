"""Compute delay per metre of queue by severity, and use it to impute delays missing from the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailback.functions.sql import aliased_columns

# Rows of any incident type contribute to a rate, provided they report both a delay and a length.
_RATE_FILTER = "delay_time_s <> 0 AND delay_length_m <> 0"
RATE_AGGREGATES = {
    "observations": f"count_if({_RATE_FILTER})",
    "total_delay_s": f"sum(delay_time_s) FILTER (WHERE {_RATE_FILTER})",
    "total_length_m": f"sum(delay_length_m) FILTER (WHERE {_RATE_FILTER})",
}
DELAY_PER_METER = "try_divide(total_delay_s, total_length_m)"


def compute_rate_totals(
    history: DataFrame, keys: Sequence[str] = ("severity",)
) -> DataFrame:
    """Aggregate the totals used to compute delay rates. Also supports streaming DataFrames."""
    return (
        history.filter(_RATE_FILTER)
        .groupBy(*keys)
        .agg(*aliased_columns(**RATE_AGGREGATES))
    )


def merge_rate_totals(
    totals: DataFrame, keys: Sequence[str] = ("severity",)
) -> DataFrame:
    """Merge partial rate totals computed from separate subsets of history."""
    return totals.groupBy(*keys).agg(
        *aliased_columns(**{name: f"sum({name})" for name in RATE_AGGREGATES})
    )


def compute_delay_rates(history: DataFrame) -> DataFrame:
    """Compute the delay rate for each severity as total delay divided by total length."""
    return compute_rate_totals(history).selectExpr(
        "severity", f"{DELAY_PER_METER} AS delay_per_meter"
    )


def impute_delays(
    observations: DataFrame, rates: DataFrame, keys: Sequence[str] = ("severity",)
) -> DataFrame:
    """Add ``delay_s`` from the reported delay, falling back to length times rate, or null if neither is available."""
    return observations.join(rates, list(keys), "left").selectExpr(
        "* EXCEPT (delay_per_meter)",
        "IF(delay_time_s > 0, delay_time_s, delay_per_meter * delay_length_m) AS delay_s",
    )
