"""Simplify route paths for storage and map rendering."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tailback.operators.kernels import douglas_peucker
from tailback.operators.steps import STEP_KEY, explode_route_steps, with_track

TOLERANCE_M = 25.0


def simplify_paths(routes: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """Apply Douglas-Peucker to each step's path, dropping vertices within ``tolerance_m`` of the simplified line."""

    @arrow_udf("array<boolean>")
    def compute_keep_mask(tracks: pa.Array) -> pa.Array:
        return douglas_peucker(tracks, tolerance_m)

    return (
        with_track(explode_route_steps(routes).filter("size(path) > 0"))
        .withColumn("kept", compute_keep_mask("track"))
        .selectExpr(
            *STEP_KEY,
            "size(path) AS vertices",
            "filter(arrays_zip(path, kept), v -> v.kept).path AS path"
        )
    )
