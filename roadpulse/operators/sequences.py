"""Per-vehicle sequence analyses: activity sessions and odometer regressions.

A per-vehicle window over all readings would send a hot vehicle (one may
send a third of all readings) to a single task.  Both analyses are instead
split by time:

* Sessions: readings are bucketed by ``gap``.  Two readings in the same
  bucket are less than ``gap`` apart, so a bucket never splits; it is
  reduced to one segment row by a map-side combined aggregate.  Only the
  segments (at most one per vehicle and ``gap`` of time, independent of
  the reading rate) are ordered per vehicle to chain them into sessions.
* Odometer regressions: readings are reduced to one row per (vehicle,
  time), compared with their predecessor inside an hour chunk, and the
  first row of each chunk is compared with the last row of the previous
  non-empty chunk, found from a per-vehicle table of chunk summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import finite
from roadpulse.operators.prepare import COMPLETE_READINGS_SQL as _COMPLETE

_MICROS_PER_SECOND = 1_000_000


def time_bucket(us_col, length_us: int):
    """Number of the epoch-aligned stretch of ``length_us`` microseconds that holds a time."""
    return ((us_col - F.pmod(us_col, F.lit(length_us))) / F.lit(length_us)).cast("bigint")


def session_segments(complete: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """One row per vehicle and ``gap``-long time bucket holding readings.

    Columns: vehicle_id, bucket, start_us, end_us, readings, distance_sum,
    speed_sum, speed_count.  Segments combine by sums, mins and maxes, so
    they can be maintained incrementally from a stream.
    """
    gap = int(round(gap_seconds * _MICROS_PER_SECOND))
    us = F.unix_micros("reading_time")
    distance = finite(F.col("distance"))
    speed = finite(F.col("speed_kmh"))
    return complete.groupBy("vehicle_id", time_bucket(us, gap).alias("bucket")).agg(
        F.min(us).alias("start_us"),
        F.max(us).alias("end_us"),
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(distance), F.lit(0.0)).alias("distance_sum"),
        F.coalesce(F.sum(speed), F.lit(0.0)).alias("speed_sum"),
        F.count(speed).alias("speed_count"),
    )


def number_sessions(segments: DataFrame, gap_us: int) -> DataFrame:
    """``segments`` (one row per vehicle and ``gap_us``-long bucket) with ``session``, their vehicle's running number."""
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("bucket")
    prev_bucket = F.lag("bucket").over(by_vehicle)
    prev_end = F.lag("end_us").over(by_vehicle)
    starts = segments.withColumn(
        "_new",
        F.when(
            prev_bucket.isNull()
            | (prev_bucket != F.col("bucket") - 1)
            | (F.col("start_us") - prev_end > F.lit(gap_us)),
            1,
        ).otherwise(0),
    )
    running = by_vehicle.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("session", F.sum("_new").over(running)).drop("_new")


def sessions_from_segments(segments: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """Chain bucket segments into sessions split by silences longer than ``gap``."""
    numbered = number_sessions(segments, int(round(gap_seconds * _MICROS_PER_SECOND)))
    sessions = numbered.groupBy("vehicle_id", "session").agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("readings").alias("readings"),
        F.sum("distance_sum").alias("distance_sum"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_count").alias("speed_count"),
    )
    return sessions.select(
        "vehicle_id",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        F.col("readings").cast("bigint"),
        "distance_sum",
        F.when(F.col("speed_count") > 0, F.col("speed_sum") / F.col("speed_count")).alias("mean_speed"),
    )


def vehicle_sessions(complete: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """Per-vehicle activity sessions: start, end, readings, finite distance sum, mean finite speed."""
    return sessions_from_segments(session_segments(complete, gap_seconds), gap_seconds)


def odometer_regressions(complete: DataFrame, chunk_seconds: float = 3600) -> DataFrame:
    """Vehicles whose odometer decreases in (reading_time, odometer) order.

    Identical rows collapse to one.  Returns readings (after collapsing),
    regressions, the largest drop and the time of the first regression, for
    vehicles with at least one regression.
    """
    chunk = int(round(chunk_seconds * _MICROS_PER_SECOND))
    rows = complete.filter(finite(F.col("odometer")).isNotNull()).distinct()
    readings = rows.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("readings"))
    per_time = rows.groupBy("vehicle_id", "reading_time").agg(
        F.min("odometer").alias("min_odo"), F.max("odometer").alias("max_odo")
    )
    per_time = per_time.withColumn("chunk", time_bucket(F.unix_micros("reading_time"), chunk))
    in_chunk = Window.partitionBy("vehicle_id", "chunk").orderBy("reading_time")
    per_time = per_time.withColumn("prev_in_chunk", F.lag("max_odo").over(in_chunk))
    chunk_last = per_time.groupBy("vehicle_id", "chunk").agg(
        F.max(F.struct("reading_time", "max_odo"))["max_odo"].alias("last_odo")
    )
    by_chunk = Window.partitionBy("vehicle_id").orderBy("chunk")
    chunk_prev = chunk_last.select("vehicle_id", "chunk", F.lag("last_odo").over(by_chunk).alias("prev_chunk_odo"))
    joined = per_time.join(chunk_prev, ["vehicle_id", "chunk"])
    prev = F.coalesce(F.col("prev_in_chunk"), F.col("prev_chunk_odo"))
    flagged = joined.select(
        "vehicle_id",
        "reading_time",
        F.when(F.col("min_odo") < prev, prev - F.col("min_odo")).alias("drop"),
    ).filter(F.col("drop").isNotNull())
    per_vehicle = flagged.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("regressions"),
        F.max("drop").alias("max_drop"),
        F.min("reading_time").alias("first_regression_time"),
    )
    return per_vehicle.join(readings, "vehicle_id").select(
        "vehicle_id", "readings", "regressions", "max_drop", "first_regression_time"
    )


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

VEHICLE_SESSIONS_SQL = f"""SELECT vehicle_id, min(reading_time) AS session_start, max(reading_time) AS session_end,
  count(*) AS readings, coalesce(sum(distance) FILTER (WHERE isfinite(distance)), 0) AS distance_sum,
  avg(speed_kmh) FILTER (WHERE isfinite(speed_kmh)) AS mean_speed
FROM (SELECT *, sum(brk) OVER (PARTITION BY vehicle_id ORDER BY reading_time ROWS UNBOUNDED PRECEDING) AS s
      FROM (SELECT *, CASE WHEN lag(reading_time) OVER (PARTITION BY vehicle_id ORDER BY reading_time) IS NULL
              OR epoch_us(reading_time) - epoch_us(lag(reading_time) OVER (PARTITION BY vehicle_id ORDER BY reading_time))
                 > 1800000000 THEN 1 ELSE 0 END AS brk
            FROM ({_COMPLETE})))
GROUP BY vehicle_id, s"""

ODOMETER_REGRESSIONS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM ({_COMPLETE}) WHERE isfinite(odometer)),
o AS (SELECT vehicle_id, reading_time, odometer,
        lag(odometer) OVER (PARTITION BY vehicle_id ORDER BY reading_time, odometer) AS prev FROM d)
SELECT vehicle_id, (SELECT count(*) FROM d WHERE d.vehicle_id = o.vehicle_id) AS readings,
  count(*) AS regressions, max(prev - odometer) AS max_drop, min(reading_time) AS first_regression_time
FROM o WHERE odometer < prev GROUP BY vehicle_id"""
