"""Convoys and trips on fleets that the tests make up, against brute force."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path

from roadpulse.operators import travel
from roadpulse.operators.travel import vehicle_convoys
from roadpulse.session import checkpoint_root

SCHEMA = "vehicle_id string, reading_time timestamp, latitude double, longitude double"


def test_convoys_of_a_fleet_that_shares_a_depot(spark):
    # Made-up fleet: everybody parks in one cell, few travel together; blocks of three split the crowded cells.
    draw = random.Random(5)
    start = datetime(2024, 3, 1)
    rows = []
    for vehicle in range(40):
        for slot in range(12):
            spot = 0 if slot % 3 == 0 else draw.randrange(1, 25)
            rows += [(f"v{vehicle}", start + timedelta(minutes=10 * slot + draw.random() * 9), 0.005 + spot / 100, -0.005)] * draw.randrange(1, 3)
    met = defaultdict(set)
    for a, b in combinations(sorted(set(rows)), 2):
        slots = [(r[1] - start) // timedelta(minutes=10) for r in (a, b)]
        if a[0] != b[0] and slots[0] == slots[1] and a[2] == b[2]:
            met[min(a[0], b[0]), max(a[0], b[0])].add((slots[0], a[2]))
    want = {(*p, len({s for s, _ in m}), len({c for _, c in m})) for p, m in met.items()}
    want = {w for w in want if w[2] >= 2 and w[3] >= 2}
    found = vehicle_convoys(spark.createDataFrame(rows, SCHEMA), block_rows=3).collect()
    assert len(want) > 100
    assert len(found) == len(want)
    assert {tuple(r)[:4] for r in found} == want


def test_no_readings_no_convoys(spark):
    assert vehicle_convoys(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vehicles_that_meet_once_are_not_written_as_pairs(spark):
    # Made-up fleet: all 1000 meet once, and are alone in a busier cell at other times.
    start = datetime(2024, 3, 1)
    rows = [(f"v{v}", start + timedelta(minutes=10 * slot), 0.005 + spot / 100, -0.005) for v in range(1000) for slot, spot in ((0, 1), (2 * v + 1, 0), (2 * v + 2, 0))]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    assert vehicle_convoys(spark.createDataFrame(rows, SCHEMA)).count() == 0
    written = [p for p in set(root.iterdir()) - before if any(p.glob("*.parquet"))]
    assert written
    assert all(spark.read.parquet(str(p)).count() <= len(rows) for p in written)


def test_portions_do_not_change_convoys(spark, monkeypatch):
    # Made-up fleet on twelve cells.
    draw = random.Random(7)
    rows = [(f"v{v}", datetime(2024, 3, 1) + timedelta(minutes=10 * slot), 0.005 + draw.randrange(12) / 100, -0.005) for v in range(40) for slot in range(12)]
    fleet = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(vehicle_convoys(fleet).collect())
    monkeypatch.setattr(travel, "MOST_MEETINGS", 5)
    assert len(whole) > 100
    assert sorted(vehicle_convoys(fleet, block_rows=2, block_visits=40).collect()) == whole
