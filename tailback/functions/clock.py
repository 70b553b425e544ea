"""UTC date and time expressions. They use epoch arithmetic, so they are independent of the session time zone."""

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86400


def period_index(timestamp: str, seconds: int) -> str:
    """Return the index, counted from the epoch, of the ``seconds``-long period containing ``timestamp``."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def truncate_to_period(timestamp: str, seconds: int) -> str:
    """Truncate ``timestamp`` to the start of its period, such as the hour."""
    return f"timestamp_seconds({period_index(timestamp, seconds)} * {seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(timestamp, SECONDS_PER_DAY)}))"


def utc_midnight(day: str) -> str:
    """Return the timestamp at the start of a UTC date."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def period_of_day(timestamp: str, seconds: int) -> str:
    """Return the zero-based index, within the UTC day, of the period containing ``timestamp``."""
    return f"int(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) DIV {seconds})"


def hour_of_day(timestamp: str) -> str:
    """Return the UTC hour, 0 to 23."""
    return period_of_day(timestamp, 3600)


def minute_of_day(timestamp: str) -> str:
    """Return the UTC minute of the day, 0 to 1439."""
    return period_of_day(timestamp, 60)


def is_weekday(day: str) -> str:
    """Check whether a date falls on Monday to Friday."""
    return f"(weekday({day}) < 5)"


def week_start(day: str) -> str:
    """Return the Monday of a date's week."""
    return f"date_sub({day}, weekday({day}))"


def add_seconds(timestamp: str, seconds: str | int) -> str:
    """Add an integer number of seconds to ``timestamp``."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * 1000000L)"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return f"unix_millis(timestamp_micros({micros_between(start, end)}))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return f"unix_seconds(timestamp_micros({micros_between(start, end)}))"


def follows_within(start: str, end: str, seconds: int) -> str:
    """Check whether ``end`` is 0 to ``seconds`` seconds after ``start``, inclusive."""
    return f"({micros_between(start, end)} BETWEEN 0 AND {seconds * 1_000_000})"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 in UTC, truncated to milliseconds, like ``2025-04-01T08:00:00.000Z``."""
    return f"""format_string(
        '%sT%02d:%02d:%02d.%03dZ', string({utc_date(timestamp)}), {hour_of_day(timestamp)},
        {minute_of_day(timestamp)} % 60, pmod(unix_seconds({timestamp}), 60), pmod(unix_millis({timestamp}), 1000))"""


def format_duration(seconds: str) -> str:
    """A duration as travellers see it: ``0:05 sec``, ``1 min 05 sec``, ``1 hr 01 min 05 sec``."""
    total = f"greatest({seconds}, 0)"
    format_expr = f"""CASE
        WHEN {total} < 60 THEN '0:%3$02d sec'
        WHEN {total} < 3600 THEN '%2$d min %3$02d sec'
        WHEN {total} % 3600 < 60 THEN '%1$d hr 0:%3$02d sec'
        ELSE '%1$d hr %2$02d min %3$02d sec' END"""
    return f"format_string({format_expr}, {total} DIV 3600, {total} % 3600 DIV 60, {total} % 60)"
