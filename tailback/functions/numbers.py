"""Numeric expressions: sums, means and rounding that is independent of floating-point summation order."""

from collections.abc import Mapping


def round_float_noise(value: str) -> str:
    """Round ``value`` to 6 decimals, so that the ceiling of 20.000000000000004 is 20."""
    return f"(rint(({value}) * 1e6) / 1e6)"


def nearest_integer(value: str) -> str:
    """Round ``value`` half away from zero to a bigint, after removing floating-point noise."""
    return (
        f"(IF({value} < 0, -1, 1) * floor({round_float_noise(f'abs({value})')} + 0.5D))"
    )


def weighted_mean(value: str, weight: str = "copies") -> str:
    """Build an aggregate for the mean of ``value`` weighted by ``weight``, ignoring nulls."""
    return f"sum(double({value}) * {weight}) / sum(IF({value} IS NULL, NULL, {weight}))"


def prefix_sums(items: str, value_expr: str) -> str:
    """Return the exclusive prefix sums of ``value_expr`` over each ``item`` of an array, followed by the total.

    Each round doubles the range that the sums cover. Appending one sum at a time would copy the array at every step.
    """
    initial = f"concat(array(0L), transform({items}, item -> bigint(coalesce({value_expr}, 0))))"
    scan_step = "transform(sums, (total, i) -> total + coalesce(get(sums, i - shiftleft(1, round)), 0))"
    return f"aggregate(sequence(0, length(bin(size({items}))) - 1), {initial}, (sums, round) -> {scan_step})"


def clamp(value: str, low: str | int, high: str | int) -> str:
    """Clamp ``value`` between ``low`` and ``high``. Null maps to ``low``."""
    return f"least(greatest({value}, {low}), {high})"


def bit_range_mask(first_bit: str, last_bit: str) -> str:
    """Return a bitmask with bits ``first_bit`` to ``last_bit`` set, inclusive."""
    return f"(shiftleft(2L, int({last_bit})) - shiftleft(1L, int({first_bit})))"


def masks_overlap(mask_pairs: Mapping[str, str]) -> str:
    """Check whether the bitwise AND of every pair of masks is positive."""
    return " AND ".join(f"({left} & {right}) > 0" for left, right in mask_pairs.items())
