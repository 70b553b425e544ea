"""History statistics needed by every estimate. They can be stored with each load and merged incrementally."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tailback.functions.clock import period_of_day, utc_date
from tailback.functions.incidents import CAN_DELAY, IN_UTM_RANGE
from tailback.functions.sql import aliased_columns
from tailback.operators.proximity import IS_FAR_REACHING
from tailback.operators.rates import RATE_AGGREGATES

SLOT_MINUTES = 5

# Aggregates over history rows.
SHAPE_AGGREGATES = {
    "rows": f"count_if({CAN_DELAY})",
    "latest_date": utc_date("max(request_time)"),
    "far_reaching": f"bool_or({CAN_DELAY} AND {IN_UTM_RANGE} AND {IS_FAR_REACHING})",
}
# Aggregates that merge the partial results above across groups.
SHAPE_MERGE_AGGREGATES = {
    "rows": "sum(rows)",
    "latest_date": "max(latest_date)",
    "far_reaching": "bool_or(far_reaching)",
}


class Shape(NamedTuple):
    """History statistics, including the latest date and observation counts (total and largest time slot or map cell)."""

    rows: int
    fullest: int
    latest_date: date | None
    far_reaching: bool

    @classmethod
    def of(cls, group_stats: DataFrame) -> "Shape":
        """Merge the ``SHAPE_AGGREGATES`` results of all time slots, or of all map cells."""
        row_count, latest_date, far_reaching, max_group_rows = group_stats.selectExpr(
            *SHAPE_MERGE_AGGREGATES.values(), "max(rows)"
        ).first()
        return cls(row_count or 0, max_group_rows or 0, latest_date, bool(far_reaching))


def summarize_history(history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``RATE_AGGREGATES`` and ``SHAPE_AGGREGATES`` by severity, time-of-day ``slot`` and any extra ``keys``."""
    grouped = history.groupBy(
        *keys,
        "severity",
        *aliased_columns(slot=period_of_day("request_time", 60 * SLOT_MINUTES)),
    )
    return grouped.agg(*aliased_columns(**RATE_AGGREGATES, **SHAPE_AGGREGATES))
