"""Prepare incident history for delay estimation."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tailback.functions.clock import MINUTES_PER_DAY, is_weekday, utc_date
from tailback.functions.geodesy import srid_to_zone
from tailback.functions.incidents import CAN_DELAY, INCIDENT_ID, OBSERVED_DATE
from tailback.functions.sql import aliased_columns
from tailback.operators.proximity import prepare_circles
from tailback.operators.rates import (
    DELAY_PER_METER,
    RATE_AGGREGATES,
    compute_delay_rates,
    impute_delays,
)
from tailback.operators.sizing import (
    broadcast_if_small,
    repartition_if_small,
    materialize_if_small,
)
from tailback.operators.summary import (
    SHAPE_MERGE_AGGREGATES,
    SLOT_MINUTES,
    Shape,
    summarize_history,
)

# A time slot is skewed if its row count exceeds both CROWDED_FACTOR times the per-slot mean and CROWDED_ROWS.
CROWDED_FACTOR = 8
CROWDED_ROWS = 20_000

OBSERVATION_COLUMNS = (
    "request_time",
    "jam_id",
    "incident_id",
    "jam_type",
    "severity",
    "longitude",
    "latitude",
    "delay_length_m",
    "delay_s",
)


@dataclass(frozen=True)
class Evidence:
    """Historical inputs for delay estimation. Build once and reuse to score multiple route tables.

    Each row of ``observations`` represents ``copies`` identical rows. Distances use the observation's own UTM
    zone, unless ``with_srid`` assigns another based on the observations and the prepared steps they will be joined to.
    """

    observations: DataFrame
    rates: DataFrame
    shape: Shape
    with_srid: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    @classmethod
    def from_history(
        cls,
        history: DataFrame,
        merge_copies: bool = True,
        summary: DataFrame | None = None,
        rates: DataFrame | None = None,
    ) -> "Evidence":
        """Build evidence with delay rates and statistics computed over all incident types in ``history``.

        Scans history once, unless its stored ``summary`` is provided. Precomputed ``rates`` are used as is.
        """
        summary = summarize_history(history) if summary is None else summary
        if rates is not None:
            shape = Shape.of(
                summary.groupBy("slot").agg(*aliased_columns(**SHAPE_MERGE_AGGREGATES))
            )
            return cls.of(history, to_rate_lookup(rates), shape, merge_copies)

        merge_aggs = aliased_columns(
            **{name: f"sum({name})" for name in RATE_AGGREGATES},
            **SHAPE_MERGE_AGGREGATES,
        )
        stats = summary.groupingSets([["slot"], ["severity"]], "slot", "severity").agg(
            *merge_aggs
        )
        materialized_stats = materialize_if_small(stats)
        slots = materialized_stats.filter("slot IS NOT NULL").collect()
        rates = materialized_stats.filter("slot IS NULL").selectExpr(
            "severity", f"{DELAY_PER_METER} AS delay_per_meter"
        )
        shape = Shape(
            rows=sum(slot.rows for slot in slots),
            fullest=max((slot.rows for slot in slots), default=0),
            latest_date=max((slot.latest_date for slot in slots), default=None),
            far_reaching=any(slot.far_reaching for slot in slots),
        )
        return cls.of(
            history,
            rates if materialized_stats is stats else rates.hint("broadcast"),
            shape,
            merge_copies,
        )

    @classmethod
    def of(
        cls,
        history: DataFrame,
        rates: DataFrame,
        shape: Shape,
        merge_copies: bool = True,
    ) -> "Evidence":
        """Build evidence from precomputed rates and statistics.

        Heavy duplication shows up as a skewed time slot. Deduplication is only worth a shuffle in that case.
        """
        mean_rows_per_slot = shape.rows * SLOT_MINUTES / MINUTES_PER_DAY
        observations = extract_observations(history).drop(
            "description", "starting", "ending", "road", "cause"
        )
        if merge_copies and shape.fullest > max(
            CROWDED_FACTOR * mean_rows_per_slot, CROWDED_ROWS
        ):
            return cls(
                observations.groupBy(*observations.columns).agg(
                    *aliased_columns(copies="count(*)")
                ),
                rates,
                shape,
            )
        unmerged = observations.selectExpr("*", "1L AS copies")
        return cls(
            repartition_if_small(unmerged, shape.rows, ["request_time", "jam_id"]),
            rates,
            shape,
        )

    @property
    def latest_date(self) -> date | None:
        """The latest UTC date in the history."""
        return self.shape.latest_date

    def only(self, condition: str) -> "Evidence":
        """Filter observations by ``condition``, keeping the rates and latest date of the full history."""
        return replace(self, observations=self.observations.filter(condition))

    def circles(self, lines: DataFrame) -> DataFrame:
        """Prepare the observations for the distance join with ``lines``."""
        if self.with_srid is None:
            return prepare_circles(self.observations)
        return prepare_circles(
            self.with_srid(self.observations, lines), srid_to_zone("srid")
        )


def to_rate_lookup(stored_rates: DataFrame) -> DataFrame:
    """Convert cached rates to the lookup table used by ``Evidence``, broadcasting it if small."""
    return broadcast_if_small(stored_rates.select("severity", "delay_per_meter"))


def extract_observations(history: DataFrame) -> DataFrame:
    """Filter history to rows that can delay a route, and add ``incident_id`` and ``observed_date``."""
    return history.filter(CAN_DELAY).selectExpr(
        "*", f"{INCIDENT_ID} AS incident_id", f"{OBSERVED_DATE} AS observed_date"
    )


def prepare_observations(history: DataFrame) -> DataFrame:
    """Extract observations, impute unreported delays and flag those rows as ``imputed``."""
    with_delays = impute_delays(
        extract_observations(history), broadcast_if_small(compute_delay_rates(history))
    )
    return with_delays.selectExpr(*OBSERVATION_COLUMNS, "delay_time_s <= 0 AS imputed")


def get_date_range(history: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest UTC dates in ``history``, or ``(None, None)`` if it is empty."""
    min_date, max_date = history.selectExpr(
        utc_date("min(request_time)"), utc_date("max(request_time)")
    ).first()
    return min_date, max_date


def latest_date(history: DataFrame) -> date | None:
    """Return the latest UTC date in ``history``."""
    return get_date_range(history)[1]


def count_days_by_day_type(history: DataFrame) -> DataFrame:
    """Count distinct dates per ``is_weekday`` value as ``days_of_kind``. Returns at most two rows."""
    dates = history.selectExpr(f"{OBSERVED_DATE} AS day").distinct()
    return (
        dates.groupBy(*aliased_columns(is_weekday=is_weekday("day")))
        .agg(*aliased_columns(days_of_kind="count(*)"))
        .hint("broadcast")
    )
