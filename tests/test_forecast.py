"""Congestion forecasts: against brute force on made-up readings, and against a plainer forecast on the tables."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from roadpulse import queries as q
from roadpulse.operators.forecast import congestion_forecast
from roadpulse.operators.prepare import COMPLETE_READINGS_SQL
from tests.conftest import duck

# Squared error of forecasting each hour by the congested share of earlier days in that hour, or in any hour.
HOURLY_SHARE_ERROR_SQL = f"""WITH h AS (
  SELECT epoch_us(reading_time) // 86400000000 AS day, epoch_us(reading_time) // 3600000000 % 24 AS hour, count(*) AS n, sum(congested) AS c
  FROM ({COMPLETE_READINGS_SQL}) WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL),
f AS (SELECT n, c, coalesce((SELECT sum(c) / sum(n) FROM h e WHERE e.day < h.day AND e.hour = h.hour), (SELECT sum(c) / sum(n) FROM h e WHERE e.day < h.day)) AS share FROM h)
SELECT sum(c * (1 - share) ** 2 + (n - c) * share ** 2), sum(n) FROM f WHERE share IS NOT NULL"""

SCHEMA = "reading_time timestamp, latitude double, longitude double, congested int"


def test_forecasts_use_earlier_days_only(spark):
    # Made-up readings of three cells on four days, in a few hours of the day.
    draw = random.Random(3)
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(start + timedelta(days=draw.choice([0, 1, 3]), hours=draw.choice([0, 8, 23]), minutes=draw.randrange(60)), 0.005 + draw.randrange(3) / 100, -0.005, draw.randrange(2)) for _ in range(200)]
    rows.append((start + timedelta(days=1), float("inf"), 0.0, 1))
    seen = [((t - start).days, t.hour, int(lat * 100), c) for t, lat, _, c in rows if lat < 1]
    counts, jams = Counter(s[:3] for s in seen), Counter(s[:3] for s in seen if s[3])
    keys = [k for k in counts if k[0] > 0] + [(4, h, cell) for h in range(24) for cell in range(3)]

    def expected(day: int, hour: int, cell: int) -> float:
        share = None
        for use in (lambda s: True, lambda s: s[1] == hour, lambda s: s[1:3] == (hour, cell)):
            known = [s[3] for s in seen if s[0] < day and use(s)]
            share = sum(known) / len(known) if share is None else (sum(known) + 10 * share) / (len(known) + 10)
        return share

    got = {((r.hour_start.replace(tzinfo=timezone.utc) - start).days, r.hour_start.hour, r.cell_lat): r for r in congestion_forecast(spark.createDataFrame(rows, SCHEMA), prior_readings=10).collect()}
    assert set(got) == set(keys)
    for k in keys:
        assert (got[k].readings, got[k].congested_rows) == (counts[k], jams[k])
        assert abs(got[k].forecast - expected(*k)) < 1e-9


def test_forecasts_are_no_worse_than_the_share_of_the_hour(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = q.congestion_forecast(spark, folder).where("readings > 0").collect()
    error = sum(r.congested_rows * (1 - r.forecast) ** 2 + (r.readings - r.congested_rows) * r.forecast**2 for r in rows)
    plain, readings = duck(folder).execute(HOURLY_SHARE_ERROR_SQL).fetchone()
    assert readings == sum(r.readings for r in rows) > 10_000
    assert error <= 1.02 * plain
