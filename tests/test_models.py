"""Model fits against brute-force computations on the same rows."""

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from roadpulse import queries as q
from roadpulse.operators import scoring
from roadpulse.operators.dictionary import fit_dictionaries
from roadpulse.operators.features import DEFAULT_FEATURES, assemble_features
from roadpulse.operators.prepare import type_readings
from roadpulse.operators.sampling import train_test_split
from roadpulse.plans import classifier, training
from roadpulse.sources import read_raw_readings


def _elastic_net(x, y, l1=0.24, l2=0.06, sweeps=2000):
    """Coordinate descent on ||y - Xw - b||^2/(2n) + l1*|w|_1 + l2*|w|^2/(2*sigma)."""
    n = len(y)
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    sigma = y.std()
    g = xc.T @ xc / n
    c = xc.T @ yc / n
    w = np.zeros(x.shape[1])
    for _ in range(sweeps):
        for j in range(len(w)):
            r = c[j] - g[j] @ w + g[j, j] * w[j]
            w[j] = np.sign(r) * max(abs(r) - l1, 0.0) / (g[j, j] + l2 / sigma) if g[j, j] > 0 else 0.0
    return w, ym - xm @ w


def test_speed_model_fit_matches_exact_minimiser(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    fit = training.train_speed_model(raw, scratch, split=False)
    row = fit.model_row.first()
    complete = q.drop_incomplete(spark, small_dir)
    dictionary = fit_dictionaries(complete)
    feats = training.index_features(complete, dictionary, training.TRAIN_FEATURES)
    data = np.array(
        feats.select("speed_kmh", *[F.col(c).cast("double") for c in training.TRAIN_FEATURES]).collect(), dtype=float
    )
    data = data[np.isfinite(data).all(axis=1)]
    y, x = data[:, 0], data[:, 1:]
    std = x.std(axis=0, ddof=1)
    xs = np.where(std > 0, x / np.where(std > 0, std, 1), 0.0)
    w, b = _elastic_net(xs, y)
    assert np.allclose(row["scaler_std"], std, rtol=1e-9)
    for got, want in zip(row["weights"], w):
        assert abs(got - want) <= max(1e-3 * abs(want), 1e-4)
    assert abs(row["intercept"] - b) <= max(1e-3 * abs(b), 1e-4)


def test_train_speed_model_reports_both_splits_and_saves_one_artefact(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    result = training.train_speed_model(raw, scratch)
    rows = {r["split"]: r for r in result.metrics.collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"]["rows"] + rows["test"]["rows"] == q.drop_incomplete(spark, small_dir).count()
    saved = spark.read.parquet(f"{result.artefact}/speed_model").first()
    assert list(saved["feature_cols"]) == list(training.TRAIN_FEATURES)
    assert spark.read.parquet(f"{result.artefact}/category_index").count() > 0


def test_speed_is_refused_as_a_feature(spark, small_dir):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    try:
        training.train_speed_model(raw, None, features=("latitude", "speed_kmh"))
    except ValueError as e:
        assert "speed_kmh" in str(e)
    else:
        raise AssertionError("speed_kmh was accepted as a feature")


def test_naive_bayes_priors_and_weights_follow_the_formulas(spark):
    rows = spark.createDataFrame(
        [([3.0, 1.0], 0), ([2.0, 0.0], 0), ([0.0, 2.0], 1)], "scaled array<double>, congested int"
    )
    params = classifier.fit_multinomial(rows, 2)
    assert params.labels == (0, 1)
    assert math.isclose(math.exp(params.log_prior[0]), 3 / 5) and math.isclose(math.exp(params.log_prior[1]), 2 / 5)
    assert np.allclose(np.exp(params.log_weights[0]), [0.75, 0.25])
    assert np.allclose(np.exp(params.log_weights[1]), [0.25, 0.75])


def test_multinomial_classifier_is_not_below_majority_share(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    result = classifier.train_congestion_classifier(raw, f"{scratch}/nb")
    for r in result.metrics.collect():
        majority = max(r["congested_rows"], r["rows"] - r["congested_rows"]) / r["rows"]
        assert r["accuracy"] >= majority - 0.01
    assert result.artefact is not None


def test_gaussian_classifier_matches_brute_force(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    result = classifier.train_gaussian_classifier(raw, f"{scratch}/gnb")
    got = {r["split"]: r for r in result.metrics.collect()}
    assembled = assemble_features(type_readings(raw), DEFAULT_FEATURES, keep=("congested",))
    rows = train_test_split(assembled).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["congested"] for r in rows])
    split = np.array([r["split"] for r in rows])
    train = (split == "train") & np.isfinite(x).all(axis=1)
    params = []
    for c in (0, 1):
        xc = x[train & (y == c)]
        params.append((np.log(len(xc) / train.sum()), xc.mean(0), xc.var(0)))

    def posterior(c, xs):
        prior, mu, var = params[c]
        with np.errstate(all="ignore"):
            return prior - 0.5 * np.sum(np.log(2 * np.pi * var) + (xs - mu) ** 2 / var, axis=1)

    for name in ("train", "test"):
        mask = split == name
        assert got[name]["rows"] == mask.sum()
        mask &= np.isfinite(x).all(axis=1)
        pred = (posterior(1, x[mask]) > posterior(0, x[mask])).astype(int)
        assert abs(got[name]["accuracy"] - (pred == y[mask]).mean()) < 1e-12
    assert result.artefact is not None


def test_reloaded_model_predicts_like_the_fitted_one(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    result = training.train_speed_model(raw, scratch)
    saved = training.load_speed_model_artefact(spark, scratch)
    assert saved.folder == result.artefact
    typed = q.readings_typed(spark, small_dir)
    scored = scoring.score_speed(typed, saved.model, saved.category_index)
    # The Spark ML model saved beside the parameters gives the same predictions.
    pipeline = PipelineModel.load(f"{saved.folder}/pipeline")
    row = result.model_row.first()
    assert list(pipeline.stages[0].coefficients) == list(row["weights"])
    feats = scoring.model_feature_lists(typed, saved.model, saved.category_index)
    ml = pipeline.transform(feats.withColumn("_vec", array_to_vector("scaled"))).select("prediction")
    expected = sorted(r[0] for r in scored.select("prediction").collect())
    assert np.allclose(sorted(r[0] for r in ml.collect()), expected, rtol=1e-12, atol=0)


def test_scoring_drop_report_agrees_with_scoring(spark, small_dir):
    report = {r["model_id"]: r for r in q.scoring_drop_report(spark, small_dir).collect()}
    typed = q.readings_typed(spark, small_dir)
    n = typed.count()
    models = scoring.load_all_speed_models(q._models(spark, small_dir))
    cats = q._category_index(spark, small_dir)
    for m in models:
        r = report[m.model_id]
        assert r["readings"] == n
        assert r["dropped_category"] + r["dropped_value"] + r["scored"] == n
        if m.handle_invalid != "error":
            assert r["scored"] == scoring.score_speed(typed, m, cats).count()
        else:
            rows = scoring.with_model_features(typed, m, cats, handle_invalid="skip").count()
            assert r["scored"] == rows
        if m.handle_invalid == "keep":
            assert r["dropped_category"] == 0


def test_saved_congestion_model_reloads_with_its_parameters(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    result = classifier.train_congestion_classifier(raw, scratch)
    saved = classifier.load_congestion_model(spark, scratch)
    assert saved.folder == result.artefact
    assert saved.bounds.names == training.TRAIN_FEATURES
    assert saved.params.labels == (0, 1)
    assert all(math.isclose(sum(math.exp(w) for w in ws), 1.0) for ws in saved.params.log_weights)


def test_congestion_model_table_reports_class_rows(spark):
    rows = spark.createDataFrame(
        [([3.0, 1.0], 0), ([2.0, 0.0], 0), ([0.0, 2.0], 1)], "scaled array<double>, congested int"
    )
    params = classifier.fit_multinomial(rows, 2)
    table = {r["label"]: r for r in classifier.congestion_model_table(spark, params).collect()}
    assert table[0]["rows"] == 2 and table[1]["rows"] == 1
    assert math.isclose(table[0]["log_prior"], math.log(3 / 5))
