"""Fast approximate estimates from a delay profile: history pre-aggregated by location and time.

The profile has one row per map cell, incident type, day of week and ten-minute slot, so it stops growing
once history covers those combinations.
"""

from pyspark.sql import DataFrame

from tailback.functions import clock
from tailback.functions.incidents import IS_ROADWORK, IN_UTM_RANGE, map_cell
from tailback.functions.numbers import weighted_mean
from tailback.functions.sql import literal, aliased_columns
from tailback.operators.advisories import with_totals
from tailback.operators.matching import band_bounds
from tailback.operators.observations import Evidence
from tailback.operators.proximity import (
    prepare_circles,
    prepare_lines,
    join_reaching,
    collect_line_stats,
)
from tailback.operators.rates import impute_delays
from tailback.operators.scoring import score_clusters, weekday_factor
from tailback.operators.steps import explode_route_steps
from tailback.settings import DEFAULT_SETTINGS

SLOT_MINUTES = 10

_MEASURES = ("severity", "longitude", "latitude", "delay_length_m")
_MEAN_AGGREGATES = {name: f"avg({name})" for name in _MEASURES}


def build_delay_profile(evidence: Evidence) -> DataFrame:
    """Aggregate the observations in ``evidence`` into a delay profile.

    ``n_days`` is the expected number of dates on which a traveller arriving at a random minute of the slot would have
    encountered an incident in the cell. ``delay_s`` is the mean delay on those dates.
    """
    band_start, band_end = band_bounds(
        clock.minute_of_day("request_time"), DEFAULT_SETTINGS.band
    ).values()
    slot_start = f"slot * {SLOT_MINUTES}"
    overlap_minutes = f"least(max({band_end}), {slot_start} + {SLOT_MINUTES - 1}) - greatest(min({band_start}), {slot_start}) + 1"
    slot_keys = ["jam_type", "slot"]
    incident_aggs = {name: weighted_mean(name) for name in (*_MEASURES, "delay_s")}
    return (
        impute_delays(evidence.observations.filter(IN_UTM_RANGE), evidence.rates)
        .selectExpr(
            "*", f"{clock.period_of_day('request_time', 60 * SLOT_MINUTES)} AS slot"
        )
        .groupBy(*slot_keys, "observed_date", "incident_id")
        .agg(
            *aliased_columns(
                **incident_aggs, presence=f"({overlap_minutes}) / {SLOT_MINUTES}"
            )
        )
        .groupBy(*slot_keys, "observed_date", *aliased_columns(**map_cell()))
        .agg(
            *aliased_columns(
                **_MEAN_AGGREGATES,
                delay_s="sum(delay_s * presence)",
                presence="least(sum(presence), 1)",
            )
        )
        .groupBy(
            *slot_keys,
            "cell_x",
            "cell_y",
            *aliased_columns(day_of_week="dayofweek(observed_date)"),
        )
        .agg(
            *aliased_columns(
                **_MEAN_AGGREGATES,
                n_days="sum(presence)",
                delay_s="sum(delay_s) / sum(presence)",
                first_date="min(observed_date)",
                last_date="max(observed_date)",
                ongoing=f"max(observed_date) = {literal(evidence.latest_date)}",
            )
        )
    )


def approximate_route_totals(routes: DataFrame, profile: DataFrame) -> DataFrame:
    """Approximate route travel times from ``build_delay_profile`` output alone, using the full estimate's scoring."""
    lines = prepare_lines(
        explode_route_steps(routes).filter("step_time IS NOT NULL")
    ).selectExpr(
        "*",
        f"{clock.period_of_day('step_time', 60 * SLOT_MINUTES)} AS slot",
        f"{clock.utc_date('step_time')} AS travel_date",
        "step_time AS met_at",
    )
    days_ago = "pmod(dayofweek(travel_date) - day_of_week, 7)"
    date_condition = f"""IF(
        {IS_ROADWORK},
        ({days_ago} <= 1 AND date_sub(travel_date, {days_ago}) BETWEEN first_date AND last_date)
            OR (ongoing AND last_date < travel_date),
        {clock.is_weekday('last_date')} = {clock.is_weekday('travel_date')})"""
    matches = join_reaching(
        collect_line_stats(lines), prepare_circles(profile), "slot", date_condition
    ).selectExpr(
        "*",
        "last_date AS observed_date",
        f"{weekday_factor(DEFAULT_SETTINGS.factors)} AS weekday_factor",
    )
    cell_keys = ["route_id", "jam_type", "cell_x", "cell_y"]
    measures = (*_MEASURES, "weekday_factor", "delay_s")
    cells = (
        matches.repartition("route_id")
        .groupBy(*cell_keys, "day_of_week")
        .agg(
            *aliased_columns(
                n_days="max(n_days)", **{name: f"avg({name})" for name in measures}
            )
        )
        .groupBy(*cell_keys)
        .agg(
            *aliased_columns(
                n_days="sum(n_days)",
                **{name: f"sum({name} * n_days) / sum(n_days)" for name in measures},
            )
        )
    )
    # An n_days below 1 is an encounter probability: scale the delay by it and count the cell as observed on one date.
    cells = cells.selectExpr(
        "* EXCEPT (delay_length_m, delay_s, n_days)",
        "delay_length_m AS length_m",
        "delay_s * least(n_days, 1) AS delay_s",
        "greatest(n_days, 1) AS n_days",
    )
    totals = with_totals(routes, score_clusters(cells))
    return totals.select(
        "route_id", "base_duration_s", "clusters", "delay_s", "total_duration_s"
    )
