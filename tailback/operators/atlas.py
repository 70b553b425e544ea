"""Index observations into pages by location and hour, so small route batches scan only part of the history.

A page is a one-degree grid cell at one hour of the day. The standard time band never crosses an hour boundary.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tailback.functions.clock import hour_of_day, minute_of_day
from tailback.functions.numbers import bit_range_mask, masks_overlap
from tailback.functions.sql import literal, aliased_columns
from tailback.operators.proximity import HALF_WIDTH, PATH_BOX

# Observations that extend beyond this margin go to an hourly catch-all page, read regardless of route location.
MARGIN_DEGREES = 0.2
# The catch-all page uses a grid row outside the valid latitude range.
_CATCH_ALL_COORDINATE = "100"


def assign_pages(observations: DataFrame) -> DataFrame:
    """Add each observation's ``page`` and sort by it for storage."""
    page = _observation_page(hour_of_day("request_time"))
    return observations.selectExpr("*", f"{page} AS page").orderBy(
        "page", "request_time", "jam_id"
    )


def get_pages_for_lines(
    lines: DataFrame, hour: str = hour_of_day("step_time")
) -> DataFrame:
    """Return the pages covering every observation the prepared steps can match. May contain duplicates."""
    return _explode_pages(lines.filter("step_time IS NOT NULL"), hour).select("page")


def prune_by_location(observations: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter to observations the prepared steps could match at any hour. Broadcasts at most about 65,000 page IDs."""
    required_pages = (
        get_pages_for_lines(lines, hour="0")
        .distinct()
        .withColumnRenamed("page", "wanted")
    )
    return observations.join(
        required_pages.hint("broadcast"),
        expr(f"{_observation_page('0')} = wanted"),
        "left_semi",
    )


def prune_by_location_and_time(
    observations: DataFrame,
    lines: DataFrame,
    observed_day_mask: str,
    step_day_mask: str,
) -> DataFrame:
    """Filter to observations the prepared steps could match between ``first_minute`` and ``last_minute``.

    The steps' minutes and ``step_day_mask`` are aggregated into two bitmasks per page. An observation's minute must
    be set in the minute mask, and its ``observed_day_mask`` must overlap the day mask.
    """
    hourly_lines = lines.selectExpr(
        "*",
        "explode(sequence(floor(first_minute / 60), floor(last_minute / 60))) AS hour_no",
    )
    minute_mask = bit_range_mask(
        "greatest(first_minute - hour_no * 60, 0)",
        "least(last_minute - hour_no * 60, 59)",
    )
    required_pages = (
        _explode_pages(hourly_lines, "pmod(hour_no, 24)")
        .groupBy(*aliased_columns(wanted="page"))
        .agg(
            *aliased_columns(
                wanted_minutes=f"bit_or({minute_mask})",
                wanted_days=f"bit_or({step_day_mask})",
            )
        )
    )
    masks = {
        f"shiftleft(1L, {minute_of_day('request_time')} % 60)": "wanted_minutes",
        observed_day_mask: "wanted_days",
    }
    page_condition = f"{_observation_page(hour_of_day('request_time'))} = wanted"
    return observations.join(
        required_pages.hint("broadcast"),
        expr(f"{page_condition} AND {masks_overlap(masks)}"),
        "left_semi",
    )


def _explode_pages(lines: DataFrame, hour: str) -> DataFrame:
    margin = literal(MARGIN_DEGREES)
    x_range = f"sequence(floor({PATH_BOX.west} - {margin}), floor({PATH_BOX.east} + {margin}))"
    y_range = f"sequence(floor(greatest({PATH_BOX.south} - {margin}, -90)), floor(least({PATH_BOX.north} + {margin}, 90)))"
    cells = lines.selectExpr(
        "*", f"{hour} AS hour", f"explode({x_range}) AS x", f"explode({y_range}) AS y"
    )
    pages = f"array({_page_id('x', 'y', 'hour')}, {_page_id('0', _CATCH_ALL_COORDINATE, 'hour')})"
    return cells.selectExpr("*", f"explode({pages}) AS page")


def _observation_page(hour: str) -> str:
    return f"""IF(
        {HALF_WIDTH} <= {literal(MARGIN_DEGREES)} AND abs(longitude) < 180 AND abs(latitude) < 90,
        {_page_id('floor(longitude)', 'floor(latitude)', hour)}, {_page_id('0', _CATCH_ALL_COORDINATE, hour)})"""


def _page_id(x: str, y: str, hour: str) -> str:
    return f"(({y} * 360L + pmod({x}, 360)) * 24 + {hour})"
