"""Choose the speed regression's penalties by cross-validation, and save the best model.

One pass over the readings collects fit statistics per fold.  All models, one
for each setting and left-out fold, are solved from these small matrices; a
second pass measures their errors together.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from operator import add

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import finite, utc_date
from roadpulse.operators.features import TARGET, check_features
from roadpulse.operators.moments import LinearFit, Moments, collect_moments, fit_elastic_net
from roadpulse.operators.prepare import complete_readings
from roadpulse.plans.artefacts import new_version, save_table, write_manifest
from roadpulse.plans.training import TRAIN_FEATURES, RegressionSettings, index_features, model_row, saved_dictionaries

SETTINGS = tuple(RegressionSettings(reg, mix) for reg, mix in product((0.03, 0.3, 3.0), (0.0, 0.8, 1.0)))
FOLDS = 5


@dataclass
class TuningReport:
    """Errors per setting, the best setting with its model on all rows, and where that was saved."""

    errors: DataFrame
    settings: RegressionSettings
    fit: LinearFit
    artefact: str


def tune_speed_model(raw: DataFrame, artefact_base: str, features=TRAIN_FEATURES, settings=SETTINGS, folds: int = FOLDS) -> TuningReport:
    """Test every setting on days left out of its fit, then fit the best one on all days and save it.

    Days are dealt to folds in turn, so a model is judged on days it has not
    seen.  The best setting has the smallest mean absolute error.  Rows need a
    finite speed and position.  A fold that is the only one with rows has no
    model, so its rows have no error.
    """
    spark = raw.sparkSession
    features = check_features(features)
    version, folder = new_version(artefact_base)
    complete = complete_readings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    dictionary = saved_dictionaries(complete, folder, f"idx-{version}")
    indexed = index_features(complete, dictionary, features)
    columns = [*features, TARGET]
    day = F.datediff(utc_date(F.col("reading_time")), F.lit("1970-01-01").cast("date"))
    rows = indexed.select(F.pmod(day, F.lit(folds)).alias("fold"), *[F.col(c).cast("double").alias(c) for c in columns])
    for c in columns:
        rows = rows.where(finite(F.col(c)).isNotNull())
    # Both passes read these few numbers of each reading instead of typing and indexing it again.
    rows.write.parquet(f"{folder}/features")
    complete.unpersist()
    rows = spark.read.parquet(f"{folder}/features")

    parts = {r["part"]: Moments.from_row(r) for r in collect_moments(rows, columns, F.col("fold")).collect()}
    errors = []
    for number, setting in enumerate(settings):
        for fold in parts:
            others = [m for part, m in parts.items() if part != fold]
            if others:
                fit = fit_elastic_net(reduce(add, others), setting.reg_param, setting.elastic_net_param)
                errors.append((number, fold, [float(s) for s in fit.slopes], fit.intercept))
    summary = _errors(rows, features, errors, len(settings)).first()
    measured = [
        (s.reg_param, s.elastic_net_param, summary["rows"], summary[f"rmse_{i}"], summary[f"mae_{i}"]) for i, s in enumerate(settings)
    ]
    best = min(range(len(settings)), key=lambda i: (measured[i][4] is None, measured[i][4] or 0.0))
    report = spark.createDataFrame(
        [(*row, i == best) for i, row in enumerate(measured)],
        "reg_param double, elastic_net_param double, rows bigint, rmse double, mae double, best boolean",
    )
    chosen = replace(settings[best])
    fit = None
    if parts:
        fit = fit_elastic_net(reduce(add, parts.values()), chosen.reg_param, chosen.elastic_net_param)
        save_table(model_row(spark, f"spd-{version}", features, fit.weights, fit.intercept, fit.scaler_std, chosen, f"idx-{version}"), f"{folder}/speed_model")
        save_table(report, f"{folder}/tuning")
        write_manifest(spark, folder, version, "speed_model", features=",".join(features))
    return TuningReport(report, chosen, fit, folder)


def _errors(rows: DataFrame, features: list[str], fits: list[tuple], settings: int) -> DataFrame:
    """One row: the number of rows, and rmse and mae of every setting over the folds that its models did not see."""
    sums = [F.count(F.lit(1)).alias("rows")]
    for number in range(settings):
        predicted = F.lit(None).cast("double")
        for _, fold, slopes, intercept in (f for f in fits if f[0] == number):
            value = sum((F.lit(slope) * F.col(name) for slope, name in zip(slopes, features)), F.lit(intercept))
            predicted = F.when(F.col("fold") == fold, value).otherwise(predicted)
        error = F.col(TARGET) - predicted
        sums += [F.sqrt(F.avg(error * error)).alias(f"rmse_{number}"), F.avg(F.abs(error)).alias(f"mae_{number}")]
    return rows.agg(*sums)
