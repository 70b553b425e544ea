"""Join route steps to historical observations by time of day, day type (weekday or weekend) and location."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from tailback.functions import clock
from tailback.functions.incidents import IS_ROADWORK
from tailback.functions.numbers import bit_range_mask
from tailback.functions.sql import array_of, literal, aliased_columns, named_struct
from tailback.operators.atlas import prune_by_location_and_time
from tailback.operators.observations import Evidence
from tailback.operators.proximity import (
    prepare_lines,
    join_reaching,
    collect_line_stats,
)
from tailback.operators.rates import impute_delays
from tailback.operators.steps import STEP_KEY
from tailback.operators.summary import SLOT_MINUTES
from tailback.settings import DEFAULT_SETTINGS, TimeBand
from tailback.workspace import checkpoint_dataframe

# A day bitmask has one bit per date, modulo this value, followed by one bit per day type.
_DATE_BITS = 61
_EVERY_DAY = 2**63 - 1
_MINUTE_BITS = 60


def band_bounds(minute: str, band: TimeBand) -> dict[str, str]:
    """Return SQL for ``first_minute`` and ``last_minute`` of the band around ``minute``, all in epoch minutes."""
    first = f"{minute} - {band.minutes}"
    last = f"{minute} + {band.minutes}"
    if not band.crosses_hours:
        hour_start = f"{minute} - pmod({minute}, 60)"
        first = f"greatest({first}, {hour_start})"
        last = f"least({last}, {hour_start} + 59)"
    return {"first_minute": f"({first})", "last_minute": f"({last})"}


def time_match_condition(band: TimeBand) -> str:
    """Return a SQL predicate for whether an observation's time of day is in the band around ``step_time``."""
    first, last = band_bounds(clock.period_index("step_time", 60), band).values()
    return f"(pmod({clock.period_index('request_time', 60)} - {first}, {clock.MINUTES_PER_DAY}) <= {last} - {first})"


def date_match_condition(
    latest_dates: str, earliest: str = "step_time", latest: str = "step_time"
) -> str:
    """Return a SQL predicate for whether an observation's date matches a step, or may match within a time range.

    Jams and accidents recur, so any date of the same day type (weekday or weekend) matches. Roadwork is temporary,
    so it matches only if observed before the step, and either since the previous day or on one of ``latest_dates``,
    after which no data is available.
    """
    first_day = clock.utc_date(earliest)
    last_day = clock.utc_date(latest)
    same_day_type = (
        f"{clock.is_weekday('observed_date')} = {clock.is_weekday(first_day)}"
    )
    if latest != earliest:
        same_day_type = f"{same_day_type} OR {last_day} > {first_day}"
    is_recent = f"observed_date >= date_sub({first_day}, 1) OR observed_date IN ({latest_dates})"
    return (
        f"IF({IS_ROADWORK}, request_time < {latest} AND ({is_recent}), {same_day_type})"
    )


def join_time_of_day(
    lines: DataFrame,
    evidence: Evidence,
    condition: str,
    slot_minutes: int = SLOT_MINUTES,
    known_until: str | None = None,
    any_date: bool = False,
    only_minutes: Collection[int] | None = None,
) -> DataFrame:
    """Join steps to nearby observations whose time of day falls between ``first_minute`` and ``last_minute``.

    ``met_minute`` is the matching time, in epoch minutes like the bounds. The time slot and day type are part of
    the join key, so a step is only compared with observations from a similar time of day. With ``any_date``, steps
    match both day types. Within a slot, minute and day bitmasks filter out most candidates. For a window with gaps,
    ``only_minutes`` lists the required offsets from ``first_minute``; other minutes may be skipped.

    ``condition`` must include ``date_match_condition``, because roadwork that is too old for every step (nearly all
    of it in a long history) is dropped before the shuffle. ``known_until`` names an optional per-step latest date.
    """
    latest_date = literal(evidence.latest_date)
    shape = evidence.shape
    first_day, last_day = (
        clock.utc_date(f"timestamp_seconds({bound}_minute * 60)")
        for bound in ("first", "last")
    )
    single_day_mask = (
        f"{_date_bit(first_day, latest_date)} | {_day_type_bit(first_day)}"
    )
    needs_all_days = f"{any_date or bool(known_until)} OR {last_day} > {first_day}"
    lines = lines.selectExpr(
        "*", f"IF({needs_all_days}, {_EVERY_DAY}, {single_day_mask}) AS driven_days"
    )
    if evidence.with_srid is not None:
        # Zone lookup is expensive, so first prune to observations near a step in both location and time.
        nearby = prune_by_location_and_time(
            evidence.observations,
            lines,
            _matching_days_mask(latest_date),
            "driven_days",
        )
        evidence = replace(evidence, observations=nearby)

    # Roadwork matches its observed date and the next day, or any date if there is no later data.
    day_type_changes = f"{clock.is_weekday('observed_date')} <> {clock.is_weekday('date_add(observed_date, 1)')}"
    spans_day_types = (
        "true"
        if known_until
        else f"observed_date <=> {latest_date} OR {day_type_changes}"
    )
    circles = _explode_by_day_type(
        evidence.circles(lines),
        "observed_date",
        f"{IS_ROADWORK} AND ({spans_day_types})",
        "seen_for_both",
    )
    minute_in_slot = f"{clock.minute_of_day('request_time')} % {slot_minutes}"
    circles = circles.selectExpr(
        "*",
        f"{clock.period_of_day('request_time', 60 * slot_minutes)} AS slot",
        f"shiftleft(1L, int({minute_in_slot} * {_MINUTE_BITS} DIV {slot_minutes})) AS seen_minutes",
        f"{_matching_days_mask(latest_date)} AS seen_days",
    )

    lines = _explode_by_day_type(
        lines, first_day, f"{any_date} OR {last_day} > {first_day}", "driven_on_both"
    )
    slot_numbers = f"sequence(floor(first_minute / {slot_minutes}), floor(last_minute / {slot_minutes}))"
    lines = lines.selectExpr("*", f"explode({slot_numbers}) AS slot_no").selectExpr(
        "*",
        f"int(pmod(slot_no, {clock.MINUTES_PER_DAY // slot_minutes})) AS slot",
        f"{_slot_minutes_mask(slot_minutes, only_minutes)} AS driven_minutes",
    )
    if only_minutes is not None:
        lines = lines.filter("driven_minutes > 0")
    steps = collect_line_stats(
        lines,
        since=f"min(least(date_sub({first_day}, 1), {known_until or 'NULL'}, {latest_date}))",
    )
    circles = circles.filter(
        f"NOT {IS_ROADWORK} OR request_time >= {clock.utc_midnight(literal(steps.facts['since']))}"
    )

    matched_minute = f"slot_no * {slot_minutes} + {minute_in_slot}"
    in_window = f"{matched_minute} >= first_minute AND {matched_minute} <= last_minute"
    condition = (
        f"{in_window} AND NOT (seen_for_both AND driven_on_both) AND {condition}"
    )
    join_key = "2 * slot + int(on_weekday)"
    masks = {"seen_minutes": "driven_minutes", "seen_days": "driven_days"}
    pairs = join_reaching(
        steps, circles, join_key, condition, shape.far_reaching, shape.rows, masks
    )
    pairs = pairs.selectExpr("*", f"{matched_minute} AS met_minute")
    return pairs.drop(
        "slot_no",
        "slot",
        "on_weekday",
        "seen_for_both",
        "driven_on_both",
        "first_minute",
        "last_minute",
    )


def with_band_bounds(lines: DataFrame, band: TimeBand) -> DataFrame:
    """Add the bounds of the band around ``step_time``, dropping steps where it is null."""
    bounds = band_bounds(clock.period_index("step_time", 60), band)
    return lines.filter("step_time IS NOT NULL").select("*", *aliased_columns(**bounds))


def match_lines(
    lines: DataFrame, evidence: Evidence, band: TimeBand = DEFAULT_SETTINGS.band
) -> DataFrame:
    """Like ``match_steps``, but for the output of ``prepare_lines``, which can be reused for several step times."""
    pairs = join_time_of_day(
        with_band_bounds(lines, band),
        evidence,
        date_match_condition(literal(evidence.latest_date)),
    )
    return impute_delays(pairs, evidence.rates)


def match_steps(
    steps: DataFrame, evidence: Evidence, band: TimeBand = DEFAULT_SETTINGS.band
) -> DataFrame:
    """Return one row per step and observation that match on time, day and location, with the columns of both.

    ``steps`` requires ``step_time`` and ``path``. Each pair is weighted by ``copies``, and an observation may
    match several steps. The join reads the steps up to three times, so they are prepared and checkpointed first.
    """
    return match_lines(checkpoint_dataframe(prepare_lines(steps)), evidence, band)


def find_unmatched_steps(steps: DataFrame, evidence: Evidence) -> DataFrame:
    """Return steps with no matching observation, i.e. those a left outer join would add to ``match_steps``."""
    return steps.join(
        match_steps(steps, evidence).select(*STEP_KEY).distinct(),
        list(STEP_KEY),
        "left_anti",
    )


def compute_match_coverage(steps: DataFrame, evidence: Evidence) -> DataFrame:
    """Count the matching observations, incidents and days for each step, including unmatched steps."""
    count_aggs = {
        "recurring_pairs": f"sum(IF({IS_ROADWORK}, 0, copies))",
        "roadwork_pairs": f"sum(IF({IS_ROADWORK}, copies, 0))",
        "incidents": "count(DISTINCT incident_id)",
        "n_days": "count(DISTINCT observed_date)",
    }
    match_stats = (
        match_steps(steps, evidence)
        .groupBy(*STEP_KEY)
        .agg(*aliased_columns(**count_aggs, last_observed="max(request_time)"))
    )
    return steps.join(match_stats, list(STEP_KEY), "left").selectExpr(
        *STEP_KEY,
        *(f"coalesce({name}, 0) AS {name}" for name in count_aggs),
        "last_observed",
    )


def _explode_by_day_type(
    rows: DataFrame, day: str, matches_both: str, flag_column: str
) -> DataFrame:
    """Add ``on_weekday``, emitting a weekday and a weekend copy of rows that satisfy ``matches_both``.

    ``flag_column`` is true on the weekend copy, so that a join between two such rows can be deduplicated.
    """
    single_type = named_struct(
        on_weekday=clock.is_weekday(day), **{flag_column: "false"}
    )
    both_types = ", ".join(
        named_struct(on_weekday=str(is_weekday), **{flag_column: str(not is_weekday)})
        for is_weekday in (True, False)
    )
    return rows.selectExpr(
        "*", f"inline(IF({matches_both}, array({both_types}), array({single_type})))"
    )


def _slot_minutes_mask(slot_minutes: int, only_minutes: Collection[int] | None) -> str:
    """Return SQL for a bitmask of ``slot_no``'s minutes in a step's window. In long slots, adjacent minutes share a bit."""
    slot_start = f"slot_no * {slot_minutes}"
    if only_minutes is None:
        bounds = (
            f"greatest(first_minute - {slot_start}, 0)",
            f"least(last_minute - {slot_start}, {slot_minutes - 1})",
        )
        return bit_range_mask(
            *(f"{bound} * {_MINUTE_BITS} DIV {slot_minutes}" for bound in bounds)
        )
    masks_by_offset = (
        sum(
            {
                1 << (n * _MINUTE_BITS // slot_minutes)
                for n in range(slot_minutes)
                if offset + n in only_minutes
            }
        )
        for offset in range(-slot_minutes, max(only_minutes) + 1)
    )
    return f"bigint(get({array_of(masks_by_offset)}, int({slot_start} - first_minute + {slot_minutes})))"


def _matching_days_mask(latest_date: str) -> str:
    """Return SQL for a bitmask covering every day on which an observation satisfies ``date_match_condition``."""
    roadwork_mask = " | ".join(
        _date_bit(day, latest_date)
        for day in ("observed_date", "date_add(observed_date, 1)")
    )
    return f"IF({IS_ROADWORK}, {roadwork_mask}, {_day_type_bit('observed_date')})"


def _date_bit(day: str, latest_date: str) -> str:
    """Return SQL for a date's bit. All dates after ``latest_date`` share one, as they match the same roadwork."""
    return f"shiftleft(1L, pmod(least(unix_date({day}), unix_date({latest_date}) + 1), {_DATE_BITS}))"


def _day_type_bit(day: str) -> str:
    return f"shiftleft(1L, {_DATE_BITS} + int({clock.is_weekday(day)}))"
