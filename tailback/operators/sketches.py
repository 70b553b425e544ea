"""Approximate metrics from fixed-size sketches that are built per task and merged by Spark."""

from pyspark.sql import DataFrame

from tailback.functions.incidents import HAS_ROAD, OBSERVED_DATE, IN_UTM_RANGE, map_cell
from tailback.functions.sql import aliased_columns
from tailback.operators.lifecycles import identified
from tailback.operators.regions import join_polled_regions

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
HLL_BITS = 13
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

# Hash the IDs first because the sketch ignores empty strings, which are valid IDs.
_SKETCH_AGGREGATES = {
    "observations": "count(*)",
    "sketch": f"hll_sketch_agg(xxhash64(incident_id), {HLL_BITS})",
}


def approx_incidents_per_road(history: DataFrame) -> DataFrame:
    """Estimate the distinct incident count per road, with a grand total row where ``road`` is null."""
    road_sketches = (
        identified(history)
        .filter(HAS_ROAD)
        .groupBy("road")
        .agg(*aliased_columns(**_SKETCH_AGGREGATES))
    )
    return road_sketches.rollup("road").agg(
        *aliased_columns(
            observations="sum(observations)",
            incidents="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def daily_sketches(history: DataFrame, regions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of incident IDs (up to about 8 kB) per polled region and date."""
    observations = join_polled_regions(identified(history), regions)
    return observations.groupBy(
        "region_id", *aliased_columns(observed_date=OBSERVED_DATE)
    ).agg(*aliased_columns(**_SKETCH_AGGREGATES))


def rolling_incidents(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the distinct incident count per region and date over a trailing window of ``days`` days."""
    window = f"PARTITION BY region_id ORDER BY unix_date(observed_date) RANGE {days - 1} PRECEDING"
    return sketches.selectExpr(
        "region_id",
        "observed_date",
        f"sum(observations) OVER ({window}) AS observations",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window})) AS incidents",
    )


def compute_delay_percentiles(history: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of reported delays per incident type and severity."""
    quantiles = (
        f"percentile_approx(delay_time_s, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        history.filter("delay_time_s > 0")
        .groupBy("jam_type", "severity")
        .agg(*aliased_columns(observations="count(*)", delays=quantiles))
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p50_delay_s",
            "delays[1] AS p90_delay_s",
            "delays[2] AS p99_delay_s",
        )
    )


def find_busiest_cells(
    history: DataFrame, support_denominator: int = 2000
) -> DataFrame:
    """Return the map cells that contain at least ``1 / support_denominator`` of all observations in UTM range.

    Counts are exact: partial aggregation already combines rows per cell before the shuffle, so a sketch
    would offer little benefit.
    """
    observations = history.filter(IN_UTM_RANGE)
    cells = observations.groupBy(*aliased_columns(**map_cell())).agg(
        *aliased_columns(observations="count(*)")
    )
    return cells.filter(
        cells["observations"] * support_denominator
        >= cells.selectExpr("sum(observations)").scalar()
    )
