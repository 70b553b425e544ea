"""SQL literals and helpers for using SQL strings with the DataFrame API."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Constant = bool | int | float | str | date | None


def literal(value: Constant) -> str:
    """Render a Python constant as a SQL literal. Floats are marked as doubles so they aren't parsed as decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone, so it names no instant")
        return f"TIMESTAMP'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


def array_of(values: Iterable[Constant]) -> str:
    """Build an array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[Constant]) -> str:
    """Check whether ``value`` is one of the literal ``choices``."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def decode(code: str, mapping: Mapping[int, Constant]) -> str:
    """Build a CASE expression that looks up ``code`` in ``mapping``. Unmapped codes yield null."""
    branches = " ".join(
        f"WHEN {key} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {code} {branches} END"


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields, in order."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_pushdown_barrier(**expressions: str) -> Column:
    """Like ``aliased_columns``, but block predicate pushdown for expensive expressions that are filtered on later.

    The optimizer pushes a filter below a projection by duplicating the projected expression in the predicate. It
    doesn't do this for generators, so a single-row generator avoids, for example, parsing a document twice.
    """
    return expr(f"inline(array({named_struct(**expressions)}))")


def where_afterwards(rows: DataFrame, condition: str) -> DataFrame:
    """Apply a post-join filter. A plain ``where`` would be pushed into the join and run for every candidate pair."""
    return (
        rows.select("*", with_pushdown_barrier(passes=condition))
        .filter("passes")
        .drop("passes")
    )
