"""Fits from merged statistics against fits on the rows themselves."""

import math
from datetime import date
from functools import reduce
from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse import queries as q
from roadpulse.operators import scoring
from roadpulse.operators.dictionary import fit_dictionaries
from roadpulse.operators.moments import Moments, collect_moments, fit_elastic_net
from roadpulse.plans import online, training
from roadpulse.plans.training import TRAIN_FEATURES


def objective(x, y, w, b, reg, mix):
    """The penalised squared error of a model on scaled features."""
    return ((y - x @ w - b) ** 2).mean() / 2 + reg * mix * np.abs(w).sum() + reg * (1 - mix) * (w**2).sum() / (2 * y.std())


def minimiser(x, y, reg, mix, rounds=200_000):
    """Accelerated gradient steps on the rows: an independent way to the minimum."""
    mean, centre = x.mean(0), y.mean()
    gram, target = (x - mean).T @ (x - mean) / len(y), (x - mean).T @ (y - centre) / len(y)
    gram = gram + reg * (1 - mix) / y.std() * np.eye(len(mean))
    step = 1 / np.linalg.eigvalsh(gram)[-1]
    w = ahead = np.zeros(len(mean))
    t = 1.0
    for _ in range(rounds):
        moved = ahead - step * (gram @ ahead - target)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * reg * mix, 0)
        if (ahead - new) @ (new - w) > 0:
            t, ahead = 1.0, w
            continue
        after = (1 + math.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t, moved_by = new + (t - 1) / after * (new - w), new, after, np.abs(new - w).max()
        if moved_by < 1e-14:
            break
    return w, centre - w @ mean


def scaled(x):
    std = x.std(0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
    return np.divide(x, std, out=np.zeros_like(x), where=std > 1e-12), std


@pytest.mark.parametrize("reg, mix", [(0.03, 0.0), (0.3, 0.8), (3.0, 1.0)])
def test_merged_statistics_give_the_exact_minimiser(spark, reg, mix):
    rng = np.random.default_rng(4)
    x = np.column_stack([39.77 + rng.normal(0, 1e-4, 600), rng.integers(0, 9e5, 600), np.full(600, 0.1), rng.normal(0, 1, 600)])
    y = 30 + 2e4 * (x[:, 0] - 39.77) + 1e-5 * x[:, 1] + rng.normal(0, 3, 600)
    table = spark.createDataFrame([(i % 4, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))], "g int, a double, b double, c double, d double, y double")
    parts = [Moments.from_row(r) for r in collect_moments(table, ["a", "b", "c", "d", "y"], F.col("g")).collect()]
    fit = fit_elastic_net(reduce(add, parts), reg, mix)
    rows, std = scaled(x)
    w, b = minimiser(rows, y, reg, mix)
    assert len(parts) == 4 and np.allclose(fit.scaler_std, np.where(std > 1e-12, std, 0), rtol=1e-7)
    assert np.allclose(fit.weights, w, rtol=1e-5, atol=1e-6) and math.isclose(fit.intercept, b, rel_tol=1e-5)


def test_constant_targets_and_single_rows(spark):
    table = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, y double")
    for rows in (table, table.limit(1)):
        fit = fit_elastic_net(Moments.from_row(collect_moments(rows, ["a", "y"]).first()), 0.3, 0.8)
        assert fit.weights.tolist() == [0.0] and fit.intercept == 5.0
    assert fit.scaler_std.tolist() == [0.0]


def _feature_rows(spark, data_dir):
    complete = q.drop_incomplete(spark, data_dir)
    indexed = training.index_features(complete, fit_dictionaries(complete), TRAIN_FEATURES)
    day = F.datediff(F.to_date("reading_time"), F.lit("1970-01-01").cast("date"))
    rows = np.array(indexed.select(day.cast("double"), *[F.col(c).cast("double") for c in TRAIN_FEATURES], "speed_kmh").collect(), float)
    return rows[np.isfinite(rows).all(1)]


def test_tuning_errors_are_those_of_exact_fits(spark, small_dir):
    report = q.speed_model_tuning(spark, small_dir).collect()
    rows = _feature_rows(spark, small_dir)
    folds, x, y = rows[:, 0] % 5, rows[:, 1:-1], rows[:, -1]
    assert sum(r.best for r in report) == 1 and min(report, key=lambda r: r.mae).best
    assert len(report) == 9 and {r.rows for r in report} == {len(rows)}
    for setting in report:
        errors = []
        for fold in set(folds):
            seen, std = scaled(x[folds != fold])
            w, b = minimiser(seen, y[folds != fold], setting.reg_param, setting.elastic_net_param)
            errors.append(y[folds == fold] - x[folds == fold] @ np.divide(w, std, out=np.zeros_like(w), where=std > 0) - b)
        errors = np.concatenate(errors)
        assert math.isclose(setting.mae, np.abs(errors).mean(), rel_tol=1e-5)
        assert math.isclose(setting.rmse, math.sqrt((errors**2).mean()), rel_tol=1e-5)


def test_daily_models_equal_full_refits(spark, small_dir, scratch):
    models, index = q._models(spark, small_dir), q._category_index(spark, small_dir)
    model = scoring.load_speed_model(models, q.DEFAULT_MODEL)
    saved = models.where(F.col("model_id") == q.DEFAULT_MODEL).first()
    got = {r.day: r for r in q.online_speed_model(spark, small_dir).collect()}
    typed = scoring.with_model_features(q.drop_incomplete(spark, small_dir), model, index)
    rows = typed.select(F.to_date("reading_time"), *[F.col(c).cast("double") for c in model.feature_cols], "speed_kmh").collect()
    rows = [r for r in rows if all(map(math.isfinite, r[1:]))]
    assert set(got) == {r[0] for r in rows}
    for day in sorted(got)[::5]:
        part = np.array([r[1:] for r in rows if r[0] <= day], float)
        x, std = scaled(part[:, :-1])
        w, b = minimiser(x, part[:, -1], saved.reg_param, saved.elastic_net_param)
        assert got[day].rows == len(part) and got[day].day_rows == sum(r[0] == day for r in rows)
        assert np.allclose(got[day].weights, w, rtol=1e-5, atol=1e-6) and np.allclose(got[day].scaler_std, std, rtol=1e-7)
        assert math.isclose(got[day].intercept, b, rel_tol=1e-5, abs_tol=1e-6)


def test_loads_add_up_and_repeats_do_not(spark, small_dir, scratch):
    model = scoring.load_speed_model(q._models(spark, small_dir), q.DEFAULT_MODEL)
    index, complete = q._category_index(spark, small_dir), q.drop_incomplete(spark, small_dir)
    early = F.pmod(F.xxhash64("reading_time", "vehicle_id"), F.lit(2)) == 0
    whole, halves = online.DailyStatistics(f"{scratch}/whole"), online.DailyStatistics(f"{scratch}/halves")
    whole.add(complete, model, index, load=0)
    for load, rows in [(0, complete.where(early)), (1, complete.where(~early)), (1, complete.where(~early))]:
        halves.add(rows, model, index, load=load)
    for (day, a), (other, b) in zip(whole.days(spark), halves.days(spark), strict=True):
        assert day == other and isinstance(day, date) and a.rows == b.rows
        assert np.allclose(a.comoments, b.comoments, rtol=1e-9, atol=1e-6)
