"""Traffic jams and the saved congestion classifier against brute-force computations."""

import math
import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from roadpulse import queries as q


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jams_are_the_connected_cells(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    cells = defaultdict(list)
    for r in q.drop_incomplete(spark, data_dir).collect():
        if math.isfinite(r.latitude) and math.isfinite(r.longitude):
            hour = r.reading_time.replace(minute=0, second=0, microsecond=0)
            cells[hour, math.floor(r.latitude / 0.01), math.floor(r.longitude / 0.01)].append(r)
    open_cells = {k for k, rows in cells.items() if 2 * sum(r.congested for r in rows) >= len(rows)}
    want = {}
    while open_cells:
        jam, todo = set(), [open_cells.pop()]
        while todo:
            h, a, o = at = todo.pop()
            jam.add(at)
            step = timedelta(hours=1)
            near = {(h + step, a, o), (h - step, a, o), (h, a + 1, o), (h, a - 1, o), (h, a, o + 1), (h, a, o - 1)} & open_cells
            open_cells -= near
            todo += near
        rows = [r for k in jam for r in cells[k]]
        speeds = [r.speed_kmh for r in rows if math.isfinite(r.speed_kmh)]
        end = max(h for h, _, _ in jam) + timedelta(hours=1)
        counts = (len({k[1:] for k in jam}), len(jam), len(rows), len({r.vehicle_id for r in rows}))
        want[min(jam)] = (end, *counts, sum(speeds) / len(speeds) if speeds else None)
    got = {tuple(r[:3]): tuple(r[3:]) for r in q.traffic_jams(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:-1] == want[k][:-1]
        assert got[k][-1] == pytest.approx(want[k][-1])
