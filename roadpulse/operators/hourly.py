"""Speed quantiles of any range of hours, from one small stored sketch per class and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import finite, floor_to_micros

# Items a sketch keeps per level.  Ranks are then off by about 0.2 % of a window's rows, and 1 % practically never.
SKETCH_SIZE = 2000


def hourly_sketches(complete: DataFrame) -> DataFrame:
    """Rows and a quantile sketch of the finite speeds per exact class text and UTC hour.

    Sketches add up: later loads may bring further rows for the same hour.
    """
    rows = complete.where(finite(F.col("speed_kmh")).isNotNull())
    return rows.groupBy("vehicle_type", floor_to_micros(F.col("reading_time"), 3_600_000_000).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double("speed_kmh", SKETCH_SIZE).alias("sketch")
    )


def rolling_quantiles(sketches: DataFrame, hours: int = 24, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Rows and speed quantiles per class over the last ``hours`` hours, for every full hour with any rows in them."""
    start = F.unix_seconds("hour")
    ends = F.sequence(start + 3600, start + 3600 * hours, F.lit(3600).cast("long"))
    spread = sketches.select("vehicle_type", F.explode(F.transform(ends, F.timestamp_seconds)).alias("window_end"), "rows", "sketch")
    merged = spread.groupBy("vehicle_type", "window_end").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in quantiles]
    return merged.select("vehicle_type", "window_end", "rows", *found)
