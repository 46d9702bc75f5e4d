"""Congestion forecasts for map cells and hours of the day, from the readings of earlier days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import finite, floor_to_micros
from roadpulse.session import new_work_dir

HOUR_US = 3_600_000_000
CELL = ["cell_lat", "cell_lon"]


def congestion_forecast(complete: DataFrame, cell_degrees: float = 0.01, prior_readings: float = 100.0) -> DataFrame:
    """The share of congested readings to expect, for each cell and hour of the day after the last one with readings.

    Past days have a row for each cell and hour with readings, the first day excepted, and the forecast that was
    possible on the day before, so that forecasts can be judged.  A forecast is the congested share of the cell's earlier
    readings in that hour of the day, drawn towards the whole fleet's share in that hour as if by ``prior_readings`` more
    readings; the fleet's share is drawn towards that of all hours in the same way.  Readings need a finite position.
    Without readings there is no forecast.
    """
    spark = complete.sparkSession
    located = complete.where(finite(F.col("latitude")).isNotNull() & finite(F.col("longitude")).isNotNull())
    cell = lambda degrees: F.floor(F.col(degrees) / F.lit(cell_degrees)).cast("bigint")
    hours = F.unix_micros(floor_to_micros(F.col("reading_time"), HOUR_US)) / F.lit(HOUR_US)
    path = new_work_dir(spark, "cell-hours")
    located.groupBy(cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"), hours.cast("bigint").alias("at")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("congested").cast("bigint").alias("congested_rows")
    ).write.parquet(path)
    past = spark.read.parquet(path)
    span = past.agg(F.floor(F.min("at") / 24).alias("first"), F.floor(F.max("at") / 24).alias("last")).first()
    first, coming = (span["first"], span["last"] + 1) if span["last"] is not None else (0, 0)
    next_day = past.select(*CELL).distinct().select(*CELL, F.explode(F.sequence(F.lit(24 * coming), F.lit(24 * coming + 23))).alias("at"), F.lit(0).cast("bigint").alias("readings"), F.lit(0).cast("bigint").alias("congested_rows"))
    rows = past.union(next_day).withColumns({"day": F.floor(F.col("at") / 24), "hour": F.pmod("at", F.lit(24))})

    def earlier(column: str, *by: str) -> Column:
        days_before = Window.partitionBy(*by).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(days_before), F.lit(0))

    drawn = lambda congested, readings, prior: (congested + F.lit(prior_readings) * prior) / (readings + F.lit(prior_readings))
    # One row for each hour since the first reading, so few that one task may put them in order.
    fleet = rows.groupBy("day", "hour").agg(F.sum("readings").alias("n"), F.sum("congested_rows").alias("c"))
    fleet = fleet.withColumn("overall", F.try_divide(earlier("c"), earlier("n"))).withColumn("expected", drawn(earlier("c", "hour"), earlier("n", "hour"), F.col("overall")))
    own = rows.withColumns({"own_readings": earlier("readings", *CELL, "hour"), "own_congested": earlier("congested_rows", *CELL, "hour")})
    return own.where(F.col("day") > first).join(fleet.select("day", "hour", "expected"), ["day", "hour"]).select(
        *CELL,
        F.timestamp_micros(F.col("at") * F.lit(HOUR_US)).alias("hour_start"),
        "readings",
        "congested_rows",
        drawn(F.col("own_congested"), F.col("own_readings"), F.col("expected")).alias("forecast"),
    )
