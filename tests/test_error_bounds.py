"""Sketches and intervals keep the errors they promise."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from roadpulse import queries as q
from roadpulse.operators import hourly
from roadpulse.operators.confidence import error_confidence


def test_rolling_quantiles_have_small_rank_errors(spark, small_dir, monkeypatch):
    speeds = defaultdict(list)
    for r in q.drop_incomplete(spark, small_dir).select("vehicle_type", "reading_time", "speed_kmh").collect():
        if abs(r.speed_kmh) < float("inf"):
            end = r.reading_time.replace(minute=0, second=0, microsecond=0)
            for hour in range(1, 25):
                speeds[r.vehicle_type, end + timedelta(hours=hour)].append(r.speed_kmh)
    for size in (hourly.SKETCH_SIZE, 400):  # a small sketch has to leave values out
        monkeypatch.setattr(hourly, "SKETCH_SIZE", size)
        got = q.rolling_speed_quantiles(spark, small_dir).collect()
        assert {(r.vehicle_type, r.window_end): r.rows for r in got} == {key: len(v) for key, v in speeds.items()}
        for r in got:
            window = sorted(speeds[r.vehicle_type, r.window_end])
            assert r.p50 <= r.p90 <= r.p99
            for part, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                low, high = np.searchsorted(window, value), np.searchsorted(window, value, side="right")
                assert low < high and low - 0.01 * len(window) - 1 <= part * len(window) <= high + 0.01 * len(window) + 1


@pytest.mark.parametrize("heavy", [False, True])
def test_intervals_hold_the_promised_share_of_draws(spark, heavy):
    # Made-up errors, some of them with a few very large ones.
    rng = np.random.default_rng(7)
    errors = np.round(rng.normal(0, 5, 3000), 2)
    if heavy:
        errors[:12] = 4000
    rows = [("m", float(e), 0.0) for e in errors]
    table = spark.createDataFrame(rows, "model_id string, speed_kmh double, prediction double")
    got, none = error_confidence(table, ["m", "unused"]).collect()
    assert tuple(none) == ("unused", 0, *[None] * 6)
    assert got.rows == 3000 and got.rmse == pytest.approx(np.sqrt((errors**2).mean())) and got.mae == pytest.approx(np.abs(errors).mean())
    drawn = errors[rng.integers(0, 3000, (6000, 3000))]
    for values, low, high in ((np.sqrt((drawn**2).mean(1)), got.rmse_low, got.rmse_high), (np.abs(drawn).mean(1), got.mae_low, got.mae_high)):
        # The bound may move by a twentieth of the interval, as metrics with few large errors move in steps.
        move = 0.05 * (high - low)
        assert low <= high and (values < low - move).mean() <= 0.04 and (values < low + move).mean() >= 0.01
        assert (values < high - move).mean() <= 0.99 and (values < high + move).mean() >= 0.96


def test_rows_and_errors_equal_the_evaluation(spark, small_dir):
    plain = {r.model_id: r for r in q.speed_model_evaluation(spark, small_dir).collect()}
    for r in q.speed_model_confidence(spark, small_dir).collect():
        want = plain[r.model_id]
        assert (r.rows, r.rmse, r.mae) == (want.rows, pytest.approx(want.rmse), pytest.approx(want.mae))
        assert r.rmse is None or (r.rmse_low <= r.rmse <= r.rmse_high and r.mae_low <= r.mae <= r.mae_high)
