"""Refit a speed model day by day from stored statistics.

Each load of readings leaves one small row of fit statistics per UTC day in a
store.  Models are fitted from the store alone, so a new day costs one pass
over that day's readings, however many came before.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.functions import finite, utc_date
from roadpulse.operators.features import TARGET
from roadpulse.operators.moments import MOMENT_SCHEMA, LinearFit, Moments, collect_moments, fit_elastic_net
from roadpulse.operators.scoring import SpeedModel, with_model_features
from roadpulse.plans.training import RegressionSettings, model_row
from roadpulse.streaming.batchlog import BatchLog

DAILY_FITS = "day date, day_rows bigint, rows bigint, scaler_std array<double>, weights array<double>, intercept double"


class DailyStatistics:
    """A store of fit statistics per UTC day below ``folder``.

    Loads are numbered.  Repeating one that was interrupted or finished does
    not count its readings twice, and late readings simply add to their day.
    """

    def __init__(self, folder: str):
        self.log = BatchLog(f"{folder}/statistics", StructType.fromDDL(f"day date, {MOMENT_SCHEMA}"))

    def add(self, complete: DataFrame, model: SpeedModel, category_index: DataFrame, load: int) -> None:
        """Store the statistics of one load of complete readings, with the features of a saved model.

        Readings need a finite speed and finite features; others are left out.
        """
        columns = [*model.feature_cols, TARGET]
        rows = with_model_features(complete, model, category_index)
        for c in columns:
            rows = rows.where(finite(F.col(c).cast("double")).isNotNull())
        rows = rows.select("reading_time", *[F.col(c).cast("double").alias(c) for c in columns])
        self.log.write(collect_moments(rows, columns, utc_date(F.col("reading_time"))).withColumnRenamed("part", "day"), load)

    def days(self, spark: SparkSession) -> list[tuple]:
        """Every stored day with its statistics, in order; one small row per day and load reaches the driver."""
        rows = self.log.read(spark).orderBy("day", "batch_id").collect()
        merged = []
        for day, parts in groupby(rows, lambda r: r["day"]):
            total = None
            for part in parts:
                total = Moments.from_row(part) if total is None else total + Moments.from_row(part)
            merged.append((day, total))
        return merged


def fit_each_day(spark: SparkSession, store: DailyStatistics, settings: RegressionSettings) -> list[tuple]:
    """For each stored day: its rows, all rows so far, and the model fitted on these."""
    fits: list[tuple] = []
    total = None
    for day, moments in store.days(spark):
        total = moments if total is None else total + moments
        fits.append((day, moments.rows, total.rows, fit_elastic_net(total, settings.reg_param, settings.elastic_net_param)))
    return fits


def daily_fit_table(spark: SparkSession, fits: list[tuple]) -> DataFrame:
    """The fits of :func:`fit_each_day` as a table."""

    def row(day, day_rows: int, rows: int, fit: LinearFit) -> tuple:
        return day, day_rows, rows, fit.scaler_std.tolist(), fit.weights.tolist(), fit.intercept

    return spark.createDataFrame([row(*f) for f in fits], DAILY_FITS)


def save_daily_models(spark: SparkSession, fits: list[tuple], model: SpeedModel, settings: RegressionSettings, path: str) -> None:
    """Save one model per day, named after ``model`` and the day, in the layout that scoring loads."""
    table = None
    for day, _, _, fit in fits:
        row = model_row(spark, f"{model.model_id}-{day}", model.feature_cols, fit.weights, fit.intercept, fit.scaler_std, settings, model.indexer_id)
        row = row.withColumn("handle_invalid", F.lit(model.handle_invalid))
        table = row if table is None else table.unionByName(row)
    if table is not None:
        table.coalesce(1).write.parquet(path)
