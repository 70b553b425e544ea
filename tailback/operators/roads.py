"""Road-level traffic metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tailback.functions import clock
from tailback.functions.incidents import HAS_ROAD, IS_JAM, OBSERVED_DATE, REPORTED_DELAY
from tailback.functions.sql import literal, aliased_columns
from tailback.operators.kernels import folded_names
from tailback.operators.observations import get_date_range
from tailback.operators.regions import join_polled_regions
from tailback.operators.sharing import self_join_on_feature
from tailback.workspace import checkpoint_dataframe

JAM_SLOT_S = 1800


def build_road_name_mapping(history: DataFrame) -> DataFrame:
    """Map each road name variant to its most frequent spelling, ignoring case, padding and Unicode form."""
    spellings = (
        history.selectExpr("explode(array(road, starting, ending)) AS spelling")
        .filter("trim(spelling) <> ''")
        .groupBy("spelling")
        .agg(*aliased_columns(mentions="count(*)"))
    )
    # Spark has no built-in Unicode normalization. Aggregate first so the UDF processes each spelling only once.
    normalized = spellings.withColumn(
        "name", arrow_udf(folded_names, "string")("spelling")
    )
    return normalized.selectExpr(
        "spelling",
        "mentions",
        "min_by(spelling, struct(-mentions, spelling)) OVER (PARTITION BY name) AS preferred",
        "int(count(*) OVER (PARTITION BY name)) AS variants",
    )


def build_weekly_profile(history: DataFrame) -> DataFrame:
    """Aggregate jams by road, day of week and hour, with exact median and 90th-percentile delays.

    Percentiles are computed from a histogram of delays to avoid sorting a busy road's raw rows in one task.
    """
    group_keys = ["road", "day_of_week", "hour_of_day"]
    grain = aliased_columns(
        day_of_week=f"dayofweek({OBSERVED_DATE})",
        hour_of_day=clock.hour_of_day("request_time"),
        day=OBSERVED_DATE,
        delay=REPORTED_DELAY,
    )
    histogram = (
        history.filter(f"{IS_JAM} AND {HAS_ROAD}")
        .groupBy("road", *grain)
        .agg(
            *aliased_columns(
                rows="count(*)",
                reported="count_if(delay_time_s > 0)",
                severities="sum(severity)",
            )
        )
    )
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    aggregates = aliased_columns(
        observations="sum(rows)",
        n_days="count(DISTINCT day)",
        mean_severity="sum(severities) / sum(rows)",
        mean_delay_s="try_divide(sum(delay * reported), sum(reported))",
        median_delay_s="min(IF(2 * up_to_here >= in_all, delay, NULL))",
        p90_delay_s="min(IF(10 * up_to_here >= 9 * in_all, delay, NULL))",
    )
    cumulative = histogram.selectExpr(
        "*",
        f"sum(reported) OVER ({partition_clause} ORDER BY delay) AS up_to_here",
        f"sum(reported) OVER ({partition_clause}) AS in_all",
    )
    return cumulative.groupBy(*group_keys).agg(*aggregates)


def rank_worst_roads(
    history: DataFrame, regions: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` roads by total delay per polled region and week, with their previous week's delay."""
    week_keys = ["region_id", "week_start"]
    weekly_totals = checkpoint_dataframe(
        join_polled_regions(history.filter(f"delay_time_s > 0 AND {HAS_ROAD}"), regions)
        .groupBy(
            "region_id",
            *aliased_columns(week_start=clock.week_start(OBSERVED_DATE)),
            "road",
        )
        .agg(*aliased_columns(total_delay_s="sum(delay_time_s)"))
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(week_keys)} ORDER BY total_delay_s DESC, road)"
    previous_week = weekly_totals.selectExpr(
        "region_id",
        "date_add(week_start, 7) AS week_start",
        "road",
        "total_delay_s AS before_s",
    )
    return (
        weekly_totals.selectExpr("*", f"{rank} AS rank_no")
        .filter(f"rank_no <= {top_n}")
        .join(
            weekly_totals.groupBy(*week_keys).agg(
                *aliased_columns(region_delay_s="sum(total_delay_s)")
            ),
            week_keys,
        )
        .join(previous_week, [*week_keys, "road"], "left")
        .selectExpr(
            *week_keys,
            "rank_no",
            "road",
            "total_delay_s",
            "total_delay_s / region_delay_s AS delay_share",
            "coalesce(before_s, 0) AS previous_delay_s",
        )
    )


def compute_daily_delays(history: DataFrame) -> DataFrame:
    """Sum reported delays per named road and ``observed_date``. Dates without delays are omitted."""
    delayed = history.filter(f"delay_time_s > 0 AND {HAS_ROAD}")
    return delayed.groupBy("road", *aliased_columns(observed_date=OBSERVED_DATE)).agg(
        *aliased_columns(total_delay_s="sum(delay_time_s)")
    )


def detect_delay_anomalies(
    history: DataFrame, baseline_days: int = 14, min_z_score: float = 3.0
) -> DataFrame:
    """Detect daily delay spikes per road by z-score against a rolling baseline. Days without delays count as 0."""
    n = baseline_days
    baseline_window = f"PARTITION BY road ORDER BY unix_date(observed_date) RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING"
    # Use decimals to avoid floating-point error, so a constant baseline has a variance of exactly 0.
    decimal_delay = "CAST(total_delay_s AS decimal(18, 0))"
    rolling_sum = f"sum({decimal_delay}) OVER ({baseline_window})"
    rolling_sum_squares = (
        f"sum({decimal_delay} * {decimal_delay}) OVER ({baseline_window})"
    )
    min_date, _ = get_date_range(history)
    return (
        compute_daily_delays(history)
        .selectExpr("*", f"{rolling_sum} AS total", f"{rolling_sum_squares} AS squares")
        .selectExpr(
            "* EXCEPT (total, squares)",
            f"double(total) / {n} AS baseline_mean_s",
            f"sqrt(double({n} * squares - total * total) / {n * (n - 1)}) AS baseline_sd_s",
            "try_divide(total_delay_s - baseline_mean_s, baseline_sd_s) AS z_score",
        )
        .filter(
            f"datediff(observed_date, {literal(min_date)}) >= {n} AND z_score > {literal(min_z_score)}"
        )
    )


def compute_jam_cooccurrence(history: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the lift for pairs of roads in a polled region that are jammed in the same half-hour slot.

    Each road's slots are packed into 64-bit bitmaps, so one bitwise AND compares 64 slots.
    """
    slot = clock.period_index("request_time", JAM_SLOT_S)
    bitmaps = checkpoint_dataframe(
        join_polled_regions(history.filter(f"{IS_JAM} AND {HAS_ROAD}"), regions)
        .groupBy(
            "region_id", "road", *aliased_columns(word_no=f"shiftright({slot}, 6)")
        )
        .agg(*aliased_columns(word=f"bit_or(shiftleft(1L, int({slot} & 63)))"))
    )
    road_slots = bitmaps.groupBy("region_id", "road").agg(
        *aliased_columns(slots="sum(bit_count(word))")
    )
    region_slots = (
        bitmaps.groupBy("region_id", "word_no")
        .agg(*aliased_columns(slots="bit_count(bit_or(word))"))
        .groupBy("region_id")
        .agg(*aliased_columns(region_slots="sum(slots)"))
    )
    return (
        self_join_on_feature(
            bitmaps.join(road_slots, ["region_id", "road"]),
            ["region_id", "word_no"],
            "road",
        )
        .filter("(a.word & b.word) <> 0")
        .groupBy("region_id", *aliased_columns(road_a="a.road", road_b="b.road"))
        .agg(
            *aliased_columns(
                shared_slots="sum(bit_count(a.word & b.word))",
                slots_a="max(a.slots)",
                slots_b="max(b.slots)",
            )
        )
        .join(region_slots, "region_id")
        .selectExpr(
            "* EXCEPT (region_slots)",
            "region_slots * shared_slots / (slots_a * slots_b) AS lift",
        )
    )
