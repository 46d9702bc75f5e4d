"""Traffic jams: connected stretches of map cells and hours in which most readings are congested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import finite, floor_to_micros
from roadpulse.operators.components import connected_components
from roadpulse.session import new_work_dir

HOUR_US = 3_600_000_000
CELL_HOUR = ["hour", "cell_lat", "cell_lon"]


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def traffic_jams(complete: DataFrame, cell_degrees: float = 0.01, jam_share: float = 0.5) -> DataFrame:
    """One row per jam of complete readings with a finite position.

    A cell is jammed in a UTC clock hour when at least ``jam_share`` of its readings are congested.  Jammed cells
    belong together when they are the same in consecutive hours, or share an edge in the same hour.  Readings are
    reduced to one row per cell, hour and vehicle first; only those rows are joined and grouped.
    """
    speed = finite(F.col("speed_kmh"))
    located = complete.filter(finite(F.col("latitude")).isNotNull() & finite(F.col("longitude")).isNotNull())
    visits = located.groupBy(
        floor_to_micros(F.col("reading_time"), HOUR_US).alias("hour"),
        F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("bigint").alias("cell_lon"),
        "vehicle_id",
    ).agg(F.count(F.lit(1)).alias("readings"), F.sum("congested").alias("congested"), F.sum(speed).alias("speed_sum"), F.count(speed).alias("speeds"))
    visits = _saved(visits, "cell-visits")

    sums = [F.sum(c).alias(c) for c in ("readings", "congested", "speed_sum", "speeds")]
    cells = visits.groupBy(*CELL_HOUR).agg(*sums).where(F.col("congested") >= F.lit(jam_share) * F.col("readings"))
    jammed = _saved(cells.select(F.struct(*CELL_HOUR).alias("node"), "readings", "speed_sum", "speeds"), "jammed-cells")

    def neighbour(hours: int, north: int, east: int):
        at = F.timestamp_micros(F.unix_micros("node.hour") + F.lit(hours * HOUR_US))
        return F.struct(at.alias("hour"), (F.col("node.cell_lat") + north).alias("cell_lat"), (F.col("node.cell_lon") + east).alias("cell_lon"))

    near = F.explode(F.array(neighbour(1, 0, 0), neighbour(0, 1, 0), neighbour(0, 0, 1)))
    links = jammed.select(F.col("node").alias("a"), near.alias("b")).join(jammed.select(F.col("node").alias("b")), "b", "left_semi")
    found = connected_components(links)
    members = _saved(jammed.join(found, "node", "left").withColumn("jam", F.coalesce("component", "node")).drop("component"), "jams")

    per_cell = members.groupBy("jam", "node.cell_lat", "node.cell_lon").agg(
        F.max("node.hour").alias("last"), F.count(F.lit(1)).alias("cell_hours"), *[F.sum(c).alias(c) for c in ("readings", "speed_sum", "speeds")]
    )
    extent = per_cell.groupBy("jam").agg(
        F.timestamp_micros(F.unix_micros(F.max("last")) + F.lit(HOUR_US)).alias("jam_end"),
        F.count(F.lit(1)).alias("cells"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("cell_hours", "readings")],
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
    )
    seen = visits.select(F.struct(*CELL_HOUR).alias("node"), "vehicle_id").join(members.select("node", "jam"), "node")
    vehicles = seen.select("jam", "vehicle_id").distinct().groupBy("jam").agg(F.count(F.lit(1)).alias("vehicles"))
    return extent.join(vehicles, "jam").select(
        F.col("jam.hour").alias("jam_start"),
        F.col("jam.cell_lat").alias("first_cell_lat"),
        F.col("jam.cell_lon").alias("first_cell_lon"),
        "jam_end",
        "cells",
        "cell_hours",
        "readings",
        "vehicles",
        "mean_speed",
    )
