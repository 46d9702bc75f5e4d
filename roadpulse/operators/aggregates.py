"""Fleet summaries over typed readings: congestion shares, profiles, latest positions.

Every summary is a grouped aggregate whose functions combine map-side
(count, sum, min, max, max of a struct), so a vehicle or class holding a
large share of the rows costs one partial row per task, not one hot task.
"Latest" rows are picked with ``max(struct(order keys..., values...))``
rather than a window, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import finite, floor_to_micros, utc_date, utc_hour
from roadpulse.operators.prepare import COMPLETE_READINGS_SQL as _COMPLETE
from roadpulse.operators.prepare import TYPED_READINGS_SQL as _TYPED
from roadpulse.schema import READING_FIELDS

_MICROS_PER_SECOND = 1_000_000


def _congestion_stats() -> list[Column]:
    rows = F.count(F.lit(1))
    congested = F.sum(F.col("congested")).cast("bigint")
    return [
        rows.alias("rows"),
        congested.alias("congested_rows"),
        (congested / rows).alias("congested_share"),
        F.avg(finite(F.col("speed_kmh"))).alias("mean_speed"),
    ]


def congestion_rate_by_type(complete: DataFrame) -> DataFrame:
    """Rows, congested rows, congested share and mean finite speed per exact class text."""
    return complete.groupBy("vehicle_type").agg(*_congestion_stats())


def congestion_by_hour(complete: DataFrame) -> DataFrame:
    """Rows, congested rows, share and mean finite speed per UTC hour of the day."""
    return complete.groupBy(utc_hour(F.col("reading_time")).alias("hour")).agg(*_congestion_stats())


def congestion_windows(complete: DataFrame, window_seconds: float = 2) -> DataFrame:
    """Readings per epoch-aligned window of reading time: rows, congested rows, mean speed."""
    length = int(round(window_seconds * _MICROS_PER_SECOND))
    start = floor_to_micros(F.col("reading_time"), length)
    agg = complete.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("congested").cast("bigint").alias("congested_rows"),
        F.avg(finite(F.col("speed_kmh"))).alias("mean_speed"),
    )
    return agg.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(length)).alias("window_end"),
        "rows",
        "congested_rows",
        "mean_speed",
    )


def vehicle_speed_profile(complete: DataFrame) -> DataFrame:
    """Per exact vehicle text: readings, finite speed mean/min/max, congested share, time span."""
    speed = finite(F.col("speed_kmh"))
    return complete.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(speed).alias("mean_speed"),
        F.min(speed).alias("min_speed"),
        F.max(speed).alias("max_speed"),
        (F.sum("congested") / F.count(F.lit(1))).alias("congested_share"),
        F.min("reading_time").alias("first_time"),
        F.max("reading_time").alias("last_time"),
    )


LATEST_ORDER = ("reading_time", "odometer", "speed_kmh", "latitude", "longitude", "vehicle_type")


def vehicle_latest_position(complete: DataFrame) -> DataFrame:
    """Each vehicle's reading with the greatest time; ties by odometer, speed, lat, lon, class."""
    latest = complete.groupBy("vehicle_id").agg(F.max(F.struct(*LATEST_ORDER)).alias("r"))
    return latest.select(
        "vehicle_id",
        "r.reading_time",
        "r.vehicle_type",
        "r.latitude",
        "r.longitude",
        "r.speed_kmh",
        "r.odometer",
    )


def vehicle_type_conflicts(typed: DataFrame) -> DataFrame:
    """Vehicles seen with two or more exact class texts, with the rows per text.

    Rows per (vehicle, class) are counted first (map-side combined), so the
    per-vehicle lists hold one entry per distinct class text, never rows.
    """
    pairs = (
        typed.filter(F.col("vehicle_id").isNotNull() & F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_id", "vehicle_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_vehicle = pairs.groupBy("vehicle_id").agg(
        F.sort_array(F.collect_list(F.struct("vehicle_type", "n"))).alias("t")
    )
    return per_vehicle.filter(F.size("t") >= 2).select(
        "vehicle_id",
        F.col("t.vehicle_type").alias("types"),
        F.col("t.n").cast("array<bigint>").alias("counts"),
    )


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring more than once (exact texts, NULL equal to NULL), with copies."""
    return (
        raw.groupBy(*READING_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def speed_grid_cells(complete: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Rows, congested share and mean finite speed per map cell and UTC hour."""
    located = complete.filter(finite(F.col("latitude")).isNotNull() & finite(F.col("longitude")).isNotNull())
    return located.groupBy(
        F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("bigint").alias("cell_lon"),
        utc_hour(F.col("reading_time")).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("congested") / F.count(F.lit(1))).alias("congested_share"),
        F.avg(finite(F.col("speed_kmh"))).alias("mean_speed"),
    )


def vehicle_daily_distance(complete: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: readings, sum of finite non-negative distances, odometer span."""
    distance = finite(F.col("distance"))
    odometer = finite(F.col("odometer"))
    agg = complete.groupBy("vehicle_id", utc_date(F.col("reading_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(F.when(distance >= 0, distance)), F.lit(0.0)).alias("distance_sum"),
        (F.max(odometer) - F.min(odometer)).alias("odometer_span"),
    )
    return agg


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

_FINITE_SPEED = "CASE WHEN isfinite(speed_kmh) THEN speed_kmh END"

CONGESTION_RATE_BY_TYPE_SQL = f"""SELECT vehicle_type, count(*) AS rows, sum(congested) AS congested_rows,
  sum(congested) / count(*) AS congested_share, avg({_FINITE_SPEED}) AS mean_speed
FROM ({_COMPLETE}) GROUP BY vehicle_type"""

CONGESTION_BY_HOUR_SQL = f"""SELECT hour(reading_time) AS hour, count(*) AS rows, sum(congested) AS congested_rows,
  sum(congested) / count(*) AS congested_share, avg({_FINITE_SPEED}) AS mean_speed
FROM ({_COMPLETE}) GROUP BY 1"""

CONGESTION_WINDOWS_SQL = f"""SELECT make_timestamp(w) AS window_start, make_timestamp(w + 2000000) AS window_end,
  count(*) AS rows, sum(congested) AS congested_rows, avg({_FINITE_SPEED}) AS mean_speed
FROM (SELECT *, epoch_us(reading_time) - (epoch_us(reading_time) % 2000000) AS w FROM ({_COMPLETE})) GROUP BY w"""

VEHICLE_SPEED_PROFILE_SQL = f"""SELECT vehicle_id, count(*) AS readings, avg({_FINITE_SPEED}) AS mean_speed,
  min({_FINITE_SPEED}) AS min_speed, max({_FINITE_SPEED}) AS max_speed, sum(congested) / count(*) AS congested_share,
  min(reading_time) AS first_time, max(reading_time) AS last_time
FROM ({_COMPLETE}) GROUP BY vehicle_id"""

VEHICLE_LATEST_POSITION_SQL = f"""SELECT vehicle_id, reading_time, vehicle_type, latitude, longitude, speed_kmh, odometer
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY reading_time DESC, odometer DESC,
  speed_kmh DESC, latitude DESC, longitude DESC, vehicle_type DESC) AS rn FROM ({_COMPLETE})) WHERE rn = 1"""

VEHICLE_TYPE_CONFLICTS_SQL = f"""SELECT vehicle_id, list(vehicle_type ORDER BY vehicle_type) AS types,
  list(n ORDER BY vehicle_type) AS counts
FROM (SELECT vehicle_id, vehicle_type, count(*) AS n FROM ({_TYPED})
      WHERE vehicle_id IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY ALL)
GROUP BY vehicle_id HAVING count(*) >= 2"""

DUPLICATE_READINGS_SQL = """SELECT "timestamp", id, "type", latitude, longitude, speed_kmh, acceleration, distance, odometer, pos,
  count(*) AS copies FROM readings GROUP BY ALL HAVING count(*) > 1"""

SPEED_GRID_CELLS_SQL = f"""SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
  hour(reading_time) AS hour, count(*) AS rows, sum(congested) / count(*) AS congested_share, avg({_FINITE_SPEED}) AS mean_speed
FROM ({_COMPLETE}) WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY 1, 2, 3"""

VEHICLE_DAILY_DISTANCE_SQL = f"""SELECT vehicle_id, CAST(reading_time AS DATE) AS day, count(*) AS readings,
  coalesce(sum(distance) FILTER (WHERE isfinite(distance) AND distance >= 0), 0) AS distance_sum,
  max(odometer) FILTER (WHERE isfinite(odometer)) - min(odometer) FILTER (WHERE isfinite(odometer)) AS odometer_span
FROM ({_COMPLETE}) GROUP BY 1, 2"""
