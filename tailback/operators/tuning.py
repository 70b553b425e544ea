"""Tune the delay estimate's settings to minimize backtest error."""

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tailback.functions.sql import aliased_columns, named_struct
from tailback.operators.evaluation import (
    backtest_pairs,
    delays_by_threshold,
    explode_by_band,
    observed_delays,
    enclosing_band,
)
from tailback.operators.scoring import build_clusters, incident_days, weekday_factor
from tailback.settings import (
    DEFAULT_SETTINGS,
    EstimateSettings,
    TimeBand,
    WeekdayFactors,
)
from tailback.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class SearchGrid:
    """Candidate values for each setting. The first band also defines the observed delays used as ground truth."""

    bands: Sequence[TimeBand] = (
        TimeBand(),
        TimeBand(0),
        TimeBand(2, crosses_hours=True),
    )
    factors: Sequence[float] = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    cells_per_degree: Sequence[int] = (5, 25, 100)
    chances: Sequence[int] = (10, 25, 50, 75, 100)


DEFAULT_GRID = SearchGrid()


class _Variant(NamedTuple):
    """All settings except the chance threshold. Each variant is evaluated at every threshold."""

    band: TimeBand
    factors: WeekdayFactors
    cells_per_degree: int


def tune_settings(
    routes: DataFrame,
    history: DataFrame,
    grid: SearchGrid = DEFAULT_GRID,
    holdout_days: int = 2,
) -> DataFrame:
    """Search settings by coordinate descent and rank them by mean absolute error in the backtest.

    Starting from the defaults, the search sweeps all bands and cell sizes, then each of the four weekday factors in
    turn, then bands and cell sizes again. History is joined only once. The last ``holdout_days`` are excluded from the
    search, so ``holdout_mae_s`` shows whether an improvement generalizes. The ``no_delay`` columns hold the errors of
    a baseline that always predicts zero delay, which useful settings must beat.
    """
    backtest_routes, pairs = backtest_pairs(routes, history, enclosing_band(grid.bands))
    pairs_by_band = explode_by_band(pairs, dict(enumerate(grid.bands)))
    incidents = checkpoint_dataframe(
        incident_days(pairs_by_band, ["route_id", "depart_date", "band"])
    )
    actuals = checkpoint_dataframe(
        backtest_routes.join(
            observed_delays(incidents.filter("band = 0")), "route_id", "left"
        ).selectExpr(
            "route_id",
            f"days_before_end < {holdout_days} AS held_out",
            "coalesce(observed_s, 0) AS observed_s",
        )
    )
    error_deltas: dict[tuple[_Variant, int], tuple[float, float]] = {}

    def select_best_variant(variants: Iterable[_Variant]) -> _Variant:
        # Sum errors over all thresholds, because the highest ones mask the effect of most factors.
        variants = list(dict.fromkeys(variants))
        error_deltas.update(_compute_error_deltas(incidents, actuals, variants, grid))
        return min(
            variants,
            key=lambda variant: sum(
                error_deltas[variant, threshold][0] for threshold in grid.chances
            ),
        )

    def tune_band_and_cell_size(factors: WeekdayFactors) -> _Variant:
        return select_best_variant(
            itertools.starmap(
                _Variant,
                itertools.product(grid.bands, [factors], grid.cells_per_degree),
            )
        )

    best = tune_band_and_cell_size(DEFAULT_SETTINGS.factors)
    for name, default in asdict(DEFAULT_SETTINGS.factors).items():
        candidate_factors = [
            replace(best.factors, **{name: value}) for value in (default, *grid.factors)
        ]
        best = select_best_variant(
            best._replace(factors=factors) for factors in candidate_factors
        )
    tune_band_and_cell_size(best.factors)
    return _rank_settings(error_deltas, actuals)


def _compute_error_deltas(
    incidents: DataFrame,
    actuals: DataFrame,
    variants: Sequence[_Variant],
    grid: SearchGrid,
) -> dict[tuple[_Variant, int], tuple[float, float]]:
    """Return total absolute error minus the zero-delay baseline's, as (tuning, holdout) per variant and threshold."""
    variant_structs = ", ".join(
        named_struct(
            variant=str(variant_index),
            fits=f"band = {grid.bands.index(variant.band)}",
            weekday_factor=weekday_factor(variant.factors),
            cells_per_degree=str(variant.cells_per_degree),
        )
        for variant_index, variant in enumerate(variants)
    )
    prior_incidents = incidents.filter("observed_date < depart_date")
    variant_incidents = prior_incidents.selectExpr(
        "* EXCEPT (weekday_factor)", f"inline(array({variant_structs}))"
    ).filter("fits")
    keys = ["route_id", "variant"]
    delta_expr = "abs(delay_s - observed_s) - abs(observed_s)"
    delta_totals = (
        delays_by_threshold(
            build_clusters(variant_incidents, keys, "cells_per_degree"),
            keys,
            grid.chances,
        )
        .join(actuals, "route_id")
        .groupBy("variant", "min_chance")
        .agg(
            *aliased_columns(
                tuning=f"sum(IF(held_out, 0, {delta_expr}))",
                holdout=f"sum(IF(held_out, {delta_expr}, 0))",
            )
        )
    )
    error_deltas = dict.fromkeys(itertools.product(variants, grid.chances), (0.0, 0.0))
    for variant_index, threshold, tuning_delta, holdout_delta in delta_totals.collect():
        error_deltas[variants[variant_index], threshold] = (
            round(tuning_delta, 6),
            round(holdout_delta, 6),
        )
    return error_deltas


def _rank_settings(
    error_deltas: dict[tuple[_Variant, int], tuple[float, float]], actuals: DataFrame
) -> DataFrame:
    rows = [
        {
            "cells_per_degree": variant.cells_per_degree,
            "min_chance": threshold,
            **{f"band_{name}": value for name, value in asdict(variant.band).items()},
            **{
                f"{name}_factor": value
                for name, value in asdict(variant.factors).items()
            },
            "is_default": EstimateSettings(*variant, threshold) == DEFAULT_SETTINGS,
            "tuning": tuning_delta,
            "holdout": holdout_delta,
        }
        for (variant, threshold), (tuning_delta, holdout_delta) in error_deltas.items()
    ]
    rows.sort(key=lambda row: (row["tuning"], not row["is_default"]))
    ranked = pa.Table.from_pylist(rows).add_column(
        0, "rank_no", pa.array(range(1, len(rows) + 1), pa.int32())
    )
    mae_exprs = {}
    for split, split_filter in (("tuning", "NOT held_out"), ("holdout", "held_out")):
        count, baseline_error = (
            actuals.filter(split_filter)
            .selectExpr("count(*)", "coalesce(sum(abs(observed_s)), 0)")
            .first()
        )
        mae_exprs[f"{split}_mae_s"] = (
            f"try_divide({baseline_error!r}D + {split}, {count})"
        )
        mae_exprs[f"no_delay_{split}_mae_s"] = (
            f"try_divide({baseline_error!r}D, {count})"
        )
    return (
        actuals.sparkSession.createDataFrame(ranked)
        .select("*", *aliased_columns(**mae_exprs))
        .drop("tuning", "holdout")
    )
