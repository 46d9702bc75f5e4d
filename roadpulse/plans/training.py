"""Training jobs: the speed regression and the congestion classifiers.

Preparation is shared with scoring.  Dictionaries are fitted on all
complete readings (as the trainer always did), rows are split by a
seed-and-content hash, scalers are fitted on the training split, and the
models are Spark ML estimators: linear regression with an elastic-net
penalty and naive Bayes.  Fits aggregate sufficient statistics on the
executors; the driver only ever holds fitted parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import finite
from roadpulse.operators.dictionary import (
    default_dictionary_inputs,
    dictionary_sizes,
    fit_dictionaries,
    lookup_index,
)
from roadpulse.operators.features import check_features, fit_std_scaler
from roadpulse.operators.prepare import complete_readings
from roadpulse.operators.sampling import split_by_content
from roadpulse.operators.scoring import SpeedModel
from roadpulse.plans.artefacts import latest_version, new_version, save_table, write_manifest

# The trainer's feature order: position, then time, vehicle and class indexes.
TRAIN_FEATURES = ("latitude", "longitude", "timestamp_num", "id_num", "type_num")
# Dictionary input column behind each index feature.
INDEX_FEATURES = {"timestamp_num": "timestamp", "id_num": "id", "type_num": "type"}


@dataclass(frozen=True)
class RegressionSettings:
    """Elastic-net settings: penalty ``reg_param`` split by ``elastic_net_param`` between L1 and L2.

    Spark's solver is iterated to convergence (``max_iter`` is an upper
    bound), so the fit is the minimiser of the objective rather than an
    early stop.
    """

    reg_param: float = 0.3
    elastic_net_param: float = 0.8
    max_iter: int = 100
    tol: float = 1e-12


def saved_dictionaries(complete: DataFrame, folder: str, indexer_id: str) -> DataFrame:
    """Fit the dictionaries of complete readings and save them in an artefact's folder; returns the saved table.

    They are partitioned by input column, so each lookup reads its own dictionary only.
    """
    fitted = fit_dictionaries(complete).select(F.lit(indexer_id).alias("indexer_id"), "input_col", "label", "label_index")
    fitted.write.partitionBy("input_col").parquet(f"{folder}/category_index")
    return complete.sparkSession.read.parquet(f"{folder}/category_index")


def index_features(rows: DataFrame, dictionary: DataFrame, features, sizes: dict[str, int] | None = None) -> DataFrame:
    """Add the index features named in ``features`` from a fitted dictionary (of known ``sizes``, if given)."""
    inputs = default_dictionary_inputs()
    wanted = [name for name in features if name in INDEX_FEATURES]
    if sizes is None:
        sizes = dictionary_sizes(dictionary) if wanted else {}
    out = rows
    for name in wanted:
        input_col = INDEX_FEATURES[name]
        out = lookup_index(out, dictionary, input_col, inputs[input_col], name, "keep", sizes.get(input_col, 0))
    return out


def _regression(settings: RegressionSettings) -> LinearRegression:
    return LinearRegression(
        featuresCol="_vec",
        labelCol="speed_kmh",
        predictionCol="prediction",
        maxIter=settings.max_iter,
        tol=settings.tol,
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net_param,
        standardization=False,
    )


def split_metrics(predictions: DataFrame) -> DataFrame:
    """rows, rmse, mae and r2 (1 - SSE/SST) per split.

    ``rows`` counts every row of the split; the error metrics use the rows
    whose speed and prediction are finite (an infinite speed has no finite
    error).
    """
    ok = finite(F.col("speed_kmh")).isNotNull() & finite(F.col("prediction")).isNotNull()
    y = F.when(ok, F.col("speed_kmh"))
    e = y - F.col("prediction")
    sst = F.var_pop(y) * F.count(y)
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - F.sum(e * e) / sst).alias("r2"),
    )


def finite_rows(features, label: str = "speed_kmh"):
    """Rows a fit can use: finite label and finite features."""
    ok = finite(F.col(label)).isNotNull()
    for j in range(len(features)):
        ok = ok & finite(F.col("features")[j]).isNotNull()
    return ok


@dataclass
class SpeedTraining:
    """Result of a speed-model training run."""

    metrics: DataFrame
    model_row: DataFrame
    artefact: str | None


def model_row(spark: SparkSession, model_id: str, features, weights, intercept, scaler_std, settings, indexer_id) -> DataFrame:
    """One saved-model row of fitted parameters."""
    row = [
        (
            model_id,
            "speed_kmh",
            list(features),
            [float(w) for w in weights],
            float(intercept),
            [float(s) for s in scaler_std],
            indexer_id,
            "keep",
            float(settings.reg_param),
            float(settings.elastic_net_param),
            int(settings.max_iter),
        )
    ]
    schema = (
        "model_id string, label_col string, feature_cols array<string>, weights array<double>, intercept double, "
        "scaler_std array<double>, indexer_id string, handle_invalid string, reg_param double, "
        "elastic_net_param double, max_iter int"
    )
    return spark.createDataFrame(row, schema).withColumn("created_at", F.current_timestamp())


def train_speed_model(
    raw: DataFrame,
    artefact_base: str | None,
    features=TRAIN_FEATURES,
    train_fraction: float = 0.8,
    seed: int = 42,
    settings: RegressionSettings = RegressionSettings(),
    split: bool = True,
) -> SpeedTraining:
    """Train the speed regression from raw readings and save it as one artefact.

    Dictionaries are fitted on all complete rows; with ``split`` the rows are
    divided train/test, otherwise every row trains.  Features are divided by
    their sample standard deviation on the training rows.  Rows with an
    infinite speed or feature cannot enter a least-squares fit; they are
    left out of fitting and of the error metrics but counted in ``rows``.  The artefact
    folder holds the dictionaries, the model row (weights, intercept,
    divisors) and the Spark ML model.
    """
    spark = raw.sparkSession
    features = check_features(features)
    complete = complete_readings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        version, folder = new_version(artefact_base) if artefact_base else (None, None)
        indexer_id = f"idx-{version}" if version else "idx-unsaved"
        dictionary = saved_dictionaries(complete, folder, indexer_id) if folder else fit_dictionaries(complete)
        if split:
            rows = split_by_content(complete, train_fraction, seed)
        else:
            rows = complete.withColumn("split", F.lit("train"))
        indexed = index_features(rows, dictionary, features)
        assembled = indexed.select(
            "split", "speed_kmh", F.array(*[F.col(c).cast("double") for c in features]).alias("features")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        train = assembled.filter((F.col("split") == "train") & finite_rows(features))
        scaler = fit_std_scaler(train, features)
        scaled = scaler.transform(assembled).withColumn("_vec", array_to_vector("scaled"))
        lr_model = _regression(settings).fit(scaled.filter((F.col("split") == "train") & finite_rows(features)))
        predictions = lr_model.transform(scaled)
        metrics = split_metrics(predictions)
        metrics = metrics.select(
            "split", F.col("rows").cast("bigint"), "rmse", "mae", "r2"
        )
        fitted = model_row(
            spark,
            f"spd-{version or 'unsaved'}",
            features,
            lr_model.coefficients.toArray(),
            lr_model.intercept,
            scaler.stddev,
            settings,
            indexer_id,
        )
        if folder:
            save_table(fitted, f"{folder}/speed_model")
            PipelineModel(stages=[lr_model]).write().save(f"{folder}/pipeline")
            write_manifest(spark, folder, version, "speed_model", features=",".join(features))
        # The two metric rows are the job's report; keep them before the cached inputs are released.
        result = spark.createDataFrame(metrics.collect(), metrics.schema)
        assembled.unpersist()
        return SpeedTraining(result, fitted, folder)
    finally:
        complete.unpersist()


@dataclass
class SavedSpeedModel:
    """A saved speed-model artefact, loaded for scoring."""

    folder: str
    model: SpeedModel
    category_index: DataFrame


def load_speed_model_artefact(spark: SparkSession, artefact_base: str) -> SavedSpeedModel:
    """Load the newest saved speed model below ``artefact_base``: its parameters and dictionaries.

    The parameters are one small row read once; the dictionaries stay a
    table, joined when scoring.
    """
    folder = latest_version(spark, artefact_base, "speed_model")
    row = spark.read.parquet(f"{folder}/speed_model").first()
    return SavedSpeedModel(folder, SpeedModel.from_row(row), spark.read.parquet(f"{folder}/category_index"))

