"""Congestion classifiers: multinomial naive Bayes on unit-scaled features, and a Gaussian variant.

Fitting is one aggregate per class.  The fitted model is a few numbers, so
predictions are column expressions built from its priors and weights; a
class that never occurs simply has no term.  Models are saved as tables in
their own artefact location, never over a speed model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import finite
from roadpulse.operators.dictionary import dictionary_sizes, fit_dictionaries
from roadpulse.operators.features import DEFAULT_FEATURES, MinMaxScaler, assemble_features, fit_minmax
from roadpulse.operators.prepare import TYPED_READINGS_SQL, complete_readings, type_readings
from roadpulse.operators.sampling import split_by_content, train_test_split
from roadpulse.plans.artefacts import latest_version, new_version, save_table, write_manifest
from roadpulse.plans.training import TRAIN_FEATURES, index_features, saved_dictionaries

SMOOTHING = 1.0
ACCURACY_SCHEMA = "split string, rows bigint, congested_rows bigint, accuracy double"


@dataclass(frozen=True)
class NaiveBayesParams:
    """Log priors and per-feature log weights of the classes present, with their row counts."""

    labels: tuple
    log_prior: tuple
    log_weights: tuple
    rows: tuple = ()

    def scores(self, x: Column, n_features: int) -> dict:
        out = {}
        for label, prior, weights in zip(self.labels, self.log_prior, self.log_weights):
            s = F.lit(prior)
            for j in range(n_features):
                # A NaN element (from an infinite bound) carries no evidence.
                s = s + F.coalesce(F.nanvl(x[j], F.lit(None).cast("double")), F.lit(0.0)) * F.lit(weights[j])
            out[label] = s
        return out

    def probability(self, x: Column, n_features: int) -> Column:
        """Probability of class 1 (0 or 1 when a class is absent)."""
        s = self.scores(x, n_features)
        if 1 not in s:
            return F.lit(0.0)
        if 0 not in s:
            return F.lit(1.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(s[0] - s[1]))

    def prediction(self, x: Column, n_features: int) -> Column:
        """1 when class 1 scores strictly higher, else 0."""
        s = self.scores(x, n_features)
        if 1 not in s:
            return F.lit(0)
        if 0 not in s:
            return F.lit(1)
        return F.when(s[1] > s[0], F.lit(1)).otherwise(F.lit(0))


def fit_multinomial(rows: DataFrame, n_features: int, features_col: str = "scaled", label_col: str = "congested") -> NaiveBayesParams:
    """Fit multinomial naive Bayes (smoothing 1) on rows with finite, non-negative features.

    One aggregate gives rows and feature sums per class.  With no rows no class is present.
    """
    x = F.col(features_col)
    sums = [F.sum(x[j]).alias(f"s{j}") for j in range(n_features)]
    found = sorted(rows.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"), *sums).collect(), key=lambda r: r["label"])
    total = sum(r["n"] for r in found)
    labels, priors, weights = [], [], []
    for r in found:
        per_feature = [r[f"s{j}"] + SMOOTHING for j in range(n_features)]
        labels.append(int(r["label"]))
        priors.append(math.log((r["n"] + SMOOTHING) / (total + 2 * SMOOTHING)))
        weights.append(tuple(math.log(v / sum(per_feature)) for v in per_feature))
    return NaiveBayesParams(tuple(labels), tuple(priors), tuple(weights), tuple(int(r["n"]) for r in found))


def _finite_elements(col: str, n: int) -> Column:
    ok = F.lit(True)
    for j in range(n):
        ok = ok & finite(F.col(col)[j]).isNotNull()
    return ok


def accuracy_by_split(predicted: DataFrame) -> DataFrame:
    """rows, congested rows and accuracy (over the rows with a prediction) per split."""
    return predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("congested").cast("bigint").alias("congested_rows"),
        F.avg((F.col("prediction") == F.col("congested")).cast("double")).alias("accuracy"),
    )


@dataclass
class ClassifierTraining:
    metrics: DataFrame
    artefact: str | None


def train_congestion_classifier(
    raw: DataFrame, artefact_base: str | None, train_fraction: float = 0.8, seed: int = 42, split: bool = True
) -> ClassifierTraining:
    """Train the multinomial congestion classifier and report accuracy per split.

    Features are the trainer's (position, time, vehicle and class indexes),
    rescaled to [0, 1] by the minima and maxima of the training rows and clipped.
    Rows with a non-finite feature are left out of the fit and its bounds.
    Without ``split`` every row trains.
    """
    spark = raw.sparkSession
    features = TRAIN_FEATURES
    complete = complete_readings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        version, folder = new_version(artefact_base) if artefact_base else (None, None)
        dictionary = saved_dictionaries(complete, folder, f"idx-{version}") if folder else fit_dictionaries(complete)
        rows = split_by_content(complete, train_fraction, seed) if split else complete.withColumn("split", F.lit("train"))
        indexed = index_features(rows, dictionary, features)
        assembled = indexed.select(
            "split", "congested", F.array(*[F.col(c).cast("double") for c in features]).alias("features")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        usable = (F.col("split") == "train") & _finite_elements("features", len(features))
        scaler = fit_minmax(assembled.filter(usable), features)
        scaled = scaler.transform(assembled)
        params = fit_multinomial(scaled.filter(usable), len(features))
        predicted = scaled.withColumn("prediction", params.prediction(F.col("scaled"), len(features)))
        result = spark.createDataFrame(accuracy_by_split(predicted).collect(), ACCURACY_SCHEMA)
        if folder:
            bounds = [(j, n, scaler.minimum[j], scaler.maximum[j]) for j, n in enumerate(features)]
            save_table(spark.createDataFrame(bounds, "position int, feature_name string, min double, max double"), f"{folder}/minmax")
            save_table(congestion_model_table(spark, params), f"{folder}/naive_bayes")
            write_manifest(spark, folder, version, "congestion_model", features=",".join(features))
        assembled.unpersist()
        return ClassifierTraining(result, folder)
    finally:
        complete.unpersist()


def unit_scaled_rows(raw: DataFrame, columns=DEFAULT_FEATURES) -> DataFrame:
    """Readings whose default features are all finite, rescaled into [0, 1] by their minima and maxima
    and labelled by congestion."""
    typed = type_readings(raw, observed=False)
    assembled = assemble_features(typed, columns, keep=("reading_time", "vehicle_id", "congested"))
    usable = assembled.filter(_finite_elements("features", len(columns)))
    return fit_minmax(usable, columns).transform(usable)


def congestion_model_table(spark, params: NaiveBayesParams) -> DataFrame:
    """label, rows, log_prior and log_weights per class present (the fitted parameters as rows)."""
    return spark.createDataFrame(
        [(c, n, p, list(w)) for c, n, p, w in zip(params.labels, params.rows, params.log_prior, params.log_weights)],
        "label int, rows bigint, log_prior double, log_weights array<double>",
    )


def fit_congestion_model(raw: DataFrame, artefact_base: str | None = None) -> tuple[DataFrame, NaiveBayesParams]:
    """Fit multinomial naive Bayes on all unit-scaled readings; optionally save it."""
    rows = unit_scaled_rows(raw)
    params = fit_multinomial(rows, len(DEFAULT_FEATURES))
    if artefact_base:
        version, folder = new_version(artefact_base)
        save_table(congestion_model_table(rows.sparkSession, params), f"{folder}/naive_bayes")
        write_manifest(rows.sparkSession, folder, version, "unit_scaled_congestion_model", features=",".join(DEFAULT_FEATURES))
    return rows, params


def predict_congestion(rows: DataFrame, params: NaiveBayesParams, n_features: int = len(DEFAULT_FEATURES)) -> DataFrame:
    """Congestion probability and predicted class per row."""
    x = F.col("scaled")
    return rows.select(
        "reading_time",
        "vehicle_id",
        "congested",
        params.probability(x, n_features).alias("probability"),
        params.prediction(x, n_features).cast("int").alias("prediction"),
    )


@dataclass(frozen=True)
class GaussianParams:
    """Per class: log prior (class share), feature means and population variances."""

    labels: tuple
    log_prior: tuple
    mean: tuple
    var: tuple

    def log_posterior(self, x: Column, label: int) -> Column:
        i = self.labels.index(label)
        s = F.lit(self.log_prior[i])
        for j, (mu, var) in enumerate(zip(self.mean[i], self.var[i])):
            s = s - F.lit(0.5) * (F.lit(math.log(2 * math.pi * var)) + (x[j] - F.lit(mu)) ** 2 / F.lit(var))
        return s

    def prediction(self, x: Column) -> Column:
        if 1 not in self.labels:
            return F.lit(0)
        if 0 not in self.labels:
            return F.lit(1)
        return F.when(self.log_posterior(x, 1) > self.log_posterior(x, 0), F.lit(1)).otherwise(F.lit(0))


def fit_gaussian(rows: DataFrame, n_features: int, features_col: str = "features", label_col: str = "congested") -> GaussianParams:
    """Class shares, means and population variances per feature: one grouped aggregate (two result rows)."""
    x = F.col(features_col)
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(n_features):
        aggs += [F.avg(x[j]).alias(f"m{j}"), F.var_pop(x[j]).alias(f"v{j}")]
    stats = sorted(rows.groupBy(F.col(label_col).alias("label")).agg(*aggs).collect(), key=lambda r: r["label"])
    total = sum(r["n"] for r in stats)
    return GaussianParams(
        tuple(int(r["label"]) for r in stats),
        tuple(math.log(r["n"] / total) for r in stats),
        tuple(tuple(float(r[f"m{j}"]) for j in range(n_features)) for r in stats),
        tuple(tuple(float(r[f"v{j}"]) for j in range(n_features)) for r in stats),
    )


def train_gaussian_classifier(
    raw: DataFrame, artefact_base: str | None, train_fraction: float = 0.8, seed: int = 42, columns=DEFAULT_FEATURES
) -> ClassifierTraining:
    """Gaussian naive Bayes on the raw default features; accuracy on both splits.

    Each feature is normal per class with the class mean and variance on the
    training rows with finite features; priors are class shares.  The fitted
    parameters are applied as a column expression.  Rows with a non-finite
    feature are counted but get no prediction, so accuracy leaves them out.
    """
    spark = raw.sparkSession
    assembled = assemble_features(type_readings(raw, observed=False), columns, keep=("congested",))
    rows = train_test_split(assembled, train_fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.filter((F.col("split") == "train") & _finite_elements("features", len(columns)))
        params = fit_gaussian(train, len(columns))
        prediction = F.when(_finite_elements("features", len(columns)), params.prediction(F.col("features")))
        predicted = rows.withColumn("prediction", prediction)
        result = spark.createDataFrame(accuracy_by_split(predicted).collect(), ACCURACY_SCHEMA)
        folder = None
        if artefact_base:
            version, folder = new_version(artefact_base)
            table = [
                (c, p, list(m), list(v)) for c, p, m, v in zip(params.labels, params.log_prior, params.mean, params.var)
            ]
            save_table(
                spark.createDataFrame(table, "label int, log_prior double, mean array<double>, var array<double>"),
                f"{folder}/gaussian_nb",
            )
            write_manifest(spark, folder, version, "congestion_gaussian", features=",".join(columns))
        return ClassifierTraining(result, folder)
    finally:
        rows.unpersist()


@dataclass
class SavedCongestionModel:
    """A saved multinomial congestion classifier, loaded for scoring.

    ``sizes`` has the number of labels of each dictionary, the index of a NULL or unseen text.
    """

    folder: str
    params: NaiveBayesParams
    bounds: MinMaxScaler
    category_index: DataFrame
    sizes: dict[str, int]

    def score(self, readings: DataFrame) -> DataFrame:
        """``readings`` with a finite position, with ``probability`` and ``prediction`` of congestion."""
        located = readings.filter(finite(F.col("latitude")).isNotNull() & finite(F.col("longitude")).isNotNull())
        names = self.bounds.names
        indexed = index_features(located, self.category_index, names, self.sizes)
        features = indexed.withColumn("features", F.array(*[F.col(c).cast("double") for c in names]))
        x = F.col("scaled")
        return self.bounds.transform(features).select(
            *readings.columns,
            self.params.probability(x, len(names)).alias("probability"),
            self.params.prediction(x, len(names)).cast("int").alias("prediction"),
        )


def load_congestion_model(spark, artefact_base: str) -> SavedCongestionModel:
    """Load the newest saved multinomial classifier below ``artefact_base``."""
    folder = latest_version(spark, artefact_base, "congestion_model")
    classes = spark.read.parquet(f"{folder}/naive_bayes").orderBy("label").collect()
    params = NaiveBayesParams(*(tuple(tuple(r[c]) if c == "log_weights" else r[c] for r in classes) for c in ("label", "log_prior", "log_weights", "rows")))
    bounds = spark.read.parquet(f"{folder}/minmax").orderBy("position").collect()
    scaler = MinMaxScaler(*(tuple(r[c] for r in bounds) for c in ("feature_name", "min", "max")))
    categories = spark.read.parquet(f"{folder}/category_index")
    return SavedCongestionModel(folder, params, scaler, categories, dictionary_sizes(categories))


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

_UNIT_SCALED = f"""SELECT reading_time, vehicle_id, congested, {", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS x{j}"
    for j, c in enumerate(DEFAULT_FEATURES))}
FROM ({TYPED_READINGS_SQL}) WHERE {" AND ".join(f"isfinite({c})" for c in DEFAULT_FEATURES)}"""

CONGESTION_MODEL_FIT_SQL = f"""SELECT congested AS label, count(*) AS rows,
  ln((count(*) + 1) / (sum(count(*)) OVER () + 2)) AS log_prior,
  [{", ".join(f"ln((sum(x{j}) + 1) / (sum(x0 + x1 + x2 + x3 + x4) + 5))" for j in range(5))}] AS log_weights
FROM ({_UNIT_SCALED}) GROUP BY congested"""

CONGESTION_PREDICT_SQL = f"""WITH m AS ({CONGESTION_MODEL_FIT_SQL}),
s AS (SELECT *, {", ".join(
    f"(SELECT log_prior + {' + '.join(f'x{j} * log_weights[{j + 1}]' for j in range(5))} FROM m WHERE label = {c}) AS s{c}" for c in (0, 1))}
  FROM ({_UNIT_SCALED}))
SELECT reading_time, vehicle_id, congested,
  CASE WHEN s1 IS NULL THEN 0.0 WHEN s0 IS NULL THEN 1.0 ELSE 1 / (1 + exp(s0 - s1)) END AS probability,
  CASE WHEN s1 IS NULL THEN 0 WHEN s0 IS NULL OR s1 > s0 THEN 1 ELSE 0 END AS prediction
FROM s"""
