"""Running aggregates over groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.sql import aliased_columns
from tailback.operators.sizing import has_oversized_group
from tailback.workspace import checkpoint_dataframe

_MERGE_TEMPLATES = {
    "min": "least({}, {})",
    "max": "greatest({}, {})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window operations over groups defined by non-null ``keys``.

    A window sorts each group in one task. If any group is oversized (``crowded``), the rows are range-partitioned
    instead, and each partition's running aggregate is merged with the aggregate of the group's preceding partitions.
    """

    keys: Sequence[str]
    crowded: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "OrderedGroups":
        """Detect skew using ``df``, which can be any cheap-to-count table whose groups are at least as large."""
        return cls(keys, has_oversized_group(df, keys))

    def with_preceding(
        self, df: DataFrame, order_by: Sequence[str], **aggregates: tuple[str, str]
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each group. The first row of a group gets null.

        ``order_by`` lists ascending sort expressions that uniquely order a group's rows. Each aggregate pairs ``min``,
        ``max`` or ``sum`` with an input expression, e.g. ``rows_before=("sum", "1")``.
        """
        if not self.crowded:
            return df.select(
                "*",
                *aliased_columns(
                    **_preceding_window_exprs(self.keys, order_by, aggregates)
                ),
            )

        partitioned = df.repartitionByRange(*self.keys, *map(F.expr, order_by))
        partitioned = checkpoint_dataframe(
            partitioned.selectExpr("*", "spark_partition_id() AS range_no")
        )
        partition_keys = [*self.keys, "range_no"]
        partition_totals = partitioned.groupBy(*partition_keys).agg(
            *aliased_columns(
                **{
                    name: f"{function}({expr})"
                    for name, (function, expr) in aggregates.items()
                }
            )
        )
        prefix_aggs = {
            f"carried_{name}": (function, name)
            for name, (function, _) in aggregates.items()
        }
        prefix_totals = partition_totals.select(
            *partition_keys,
            *aliased_columns(
                **_preceding_window_exprs(self.keys, ["range_no"], prefix_aggs)
            ),
        )
        local_exprs = _preceding_window_exprs(partition_keys, order_by, aggregates)
        merged_exprs = {
            name: _MERGE_TEMPLATES[function].format(
                local_exprs[name], f"carried_{name}"
            )
            for name, (function, _) in aggregates.items()
        }
        return partitioned.join(prefix_totals, partition_keys).select(
            *df.columns, *aliased_columns(**merged_exprs)
        )

    def with_rank(
        self, df: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group as ``output_col``."""
        with_counts = self.with_preceding(df, order_by, rows_before=("sum", "1"))
        return with_counts.selectExpr(
            "* EXCEPT (rows_before)",
            f"int(coalesce(rows_before, 0) + 1) AS {output_col}",
        )


def _preceding_window_exprs(
    keys: Sequence[str], order_by: Sequence[str], aggregates: dict[str, tuple[str, str]]
) -> dict[str, str]:
    window = f"""PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return {
        name: f"{function}({expr}) OVER ({window})"
        for name, (function, expr) in aggregates.items()
    }
