"""Where vehicles go, and with whom: trips between map cells, and convoys."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import finite
from roadpulse.operators.dictionary import rank_labels
from roadpulse.operators.prepare import COMPLETE_READINGS_SQL as _COMPLETE
from roadpulse.operators.sequences import number_sessions, time_bucket
from roadpulse.session import new_work_dir

# Tasks run this module's code; ship it by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL = ["cell_lat", "cell_lon"]
CONVOY_FIELDS = ["a", "b", "slots", "cells", "first_slot", "last_slot"]
# Cell numbers are broadcast up to this many cells.
BROADCAST_CELLS = 500_000
# Vehicles are dealt into so many blocks at least, which gives 36 tasks.
LEAST_BLOCKS = 8
# Meetings that a task holds at once.
MOST_MEETINGS = 2_000_000


def _located(complete: DataFrame) -> DataFrame:
    return complete.where(finite(F.col("latitude")).isNotNull() & finite(F.col("longitude")).isNotNull())


def _cell(degrees: Column, cell_degrees: float) -> Column:
    return F.floor(degrees / F.lit(cell_degrees)).cast("bigint")


def trip_flows(complete: DataFrame, cell_degrees: float = 0.01, gap_seconds: float = 1800) -> DataFrame:
    """Trips between map cells: one row per origin and destination, with trips, vehicles and mean duration.

    A trip is a run of a vehicle's readings without a silence longer than ``gap_seconds``.  Each vehicle's readings are
    reduced to the first and last of every ``gap_seconds`` of time before they are put in order, so a vehicle that
    reports very often costs no more than others.
    """
    gap = int(round(gap_seconds * 1_000_000))
    us = F.unix_micros("reading_time")
    reading = F.struct(us.alias("us"), "odometer", "latitude", "longitude")
    ends = _located(complete).groupBy("vehicle_id", time_bucket(us, gap).alias("bucket")).agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
    runs = number_sessions(ends.withColumns({"start_us": F.col("first.us"), "end_us": F.col("last.us")}), gap)
    trips = runs.groupBy("vehicle_id", "session").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("last.us > first.us")
    places = {f"{end}_{axis}": _cell(F.col(f"{at}.{field}"), cell_degrees) for end, at in (("from", "first"), ("to", "last")) for axis, field in (("lat", "latitude"), ("lon", "longitude"))}
    # Counted per vehicle first, so that no task gathers the vehicles of a busy route.
    per_vehicle = trips.withColumns(places).groupBy(*places, "vehicle_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.expr("last.us - first.us")).alias("us"))
    return per_vehicle.groupBy(*places).agg(
        F.sum("n").alias("trips"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("us") / F.sum("n") / F.lit(60_000_000)).alias("mean_minutes"),
    )


def _runs(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and positions ``first``, ``first`` + 1, ... of every run of ``count`` positions, run after run."""
    run = np.repeat(np.arange(len(count)), count)
    return run, np.arange(len(run)) + np.repeat(first - np.cumsum(count) + count, count)


def _distinct(pair: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each pair in ascending order, with the number of its distinct values, the least and the greatest."""
    order = np.lexsort((value, pair))
    pair, value = pair[order], value[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    changes = np.diff(value, prepend=0) != 0
    changes[first] = True
    return pair[first], np.add.reduceat(changes, first, dtype=np.int64), value[first], value[np.append(first[1:], len(pair)) - 1]


def _convoys_of_blocks(low: int, high: int, rows: pa.Table, cells: int, crowd: int, most: int) -> Iterator[pa.RecordBatch]:
    """Convoys of a vehicle of block ``low`` with one of block ``high``, from all visits of both blocks.

    Vehicles are taken in such portions that about ``most`` meetings are in memory at once.
    """
    names = rows["vehicle_id"].combine_chunks().dictionary_encode()
    vehicles = len(names.dictionary)
    number = names.indices.to_numpy().astype(np.int64)
    block = np.empty(vehicles, np.int64)
    block[number] = rows["block"].to_numpy()
    places, place = np.unique(pc.list_flatten(rows["places"]).to_numpy(), return_inverse=True)
    slot, cell = np.divmod(places, cells)
    visits = np.sort(place * vehicles + np.repeat(number, pc.list_value_length(rows["places"]).to_numpy()))
    place, vehicle = np.divmod(visits, vehicles)

    busiest = np.full(vehicles, cells)
    np.minimum.at(busiest, vehicle, cell[place])
    parked = (np.bincount(place)[place] > crowd) & (cell[place] == busiest[vehicle])
    by_vehicle = np.flatnonzero(parked)
    by_vehicle = by_vehicle[np.argsort(vehicle[by_vehicle], kind="stable")]
    stays = np.bincount(vehicle[by_vehicle], minlength=vehicles)
    first_stay = np.cumsum(stays) - stays

    def meetings(left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(left) or not len(right):
            return
        first = np.searchsorted(place[right], place[left], "left")
        count = np.searchsorted(place[right], place[left], "right") - first
        stays_before = np.append(0, np.cumsum(stays[vehicle[right]]))
        size = (count * (1 + stays[vehicle[left]])).sum() + (stays_before[first + count] - stays_before[first]).sum()
        ranges = [(int(vehicle[side].min()), int(vehicle[side].max())) for side in (left, right)]
        widest = max((0, 1), key=lambda i: ranges[i][1] - ranges[i][0])
        if size > most and ranges[widest][0] < ranges[widest][1]:
            side = (left, right)[widest]
            lower = vehicle[side] <= sum(ranges[widest]) // 2
            for part in (side[lower], side[~lower]):
                yield from meetings(part, right) if widest == 0 else meetings(left, part)
            return
        run, at = _runs(first, count)
        a, b, where = vehicle[left][run], vehicle[right][at], place[left][run]
        if low == high:
            once = a < b
            a, b, where = a[once], b[once], where[once]
        pair = a * vehicles + b
        if len(by_vehicle):
            # Where one of them is parked in a crowd, the other is looked up.
            met = np.unique(pair)
            for one, other in (np.divmod(met, vehicles), np.divmod(met, vehicles)[::-1]):
                run, at = _runs(first_stay[one], stays[one])
                stay = place[by_vehicle[at]]
                sought = stay * vehicles + other[run]
                there = visits[np.minimum(np.searchsorted(visits, sought), len(visits) - 1)] == sought
                pair, where = np.append(pair, met[run[there]]), np.append(where, stay[there])
        # Most pairs meet once only.
        order = np.argsort(pair)
        same = np.diff(pair[order]) == 0
        again = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        if not len(again):
            return
        pair, where = pair[again], where[again]
        _, cells_met, _, _ = _distinct(pair, cell[where])
        pair, slots, first_slot, last_slot = _distinct(pair, slot[where])
        far = (slots >= 2) & (cells_met >= 2)
        a, b = np.divmod(pair[far], vehicles)
        yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(a)), names.dictionary.take(pa.array(b)), *map(pa.array, (slots[far], cells_met[far], first_slot[far], last_slot[far]))], CONVOY_FIELDS)

    light = np.flatnonzero(~parked)
    yield from meetings(light[block[vehicle[light]] == low], light[block[vehicle[light]] == high])


def vehicle_convoys(complete: DataFrame, cell_degrees: float = 0.01, slot_seconds: int = 600, block_rows: int = 1000, block_visits: int = 4_000_000) -> DataFrame:
    """Pairs of vehicles that meet in at least two time slots and two map cells.

    Two vehicles meet where both have a reading in the same cell and slot.  Most pairs that meet do so once only, and
    their number grows with the square of the fleet, so meetings are never shuffled: vehicles are dealt into blocks of
    about ``block_visits`` visits, and one task gets all visits of two blocks and finds their convoys.

    A depot where the whole fleet parks would make a pair of any two vehicles.  Where more than ``block_rows`` vehicles
    of two blocks are in one cell and slot, no pair is looked for in a vehicle's own busiest cell (the one with most
    visits by all): if two vehicles meet in two cells, the less busy of these is the busiest cell of neither.  What the
    pairs found this way do in their busiest cells is then looked up.
    """
    spark = complete.sparkSession
    slot_us = slot_seconds * 1_000_000
    visits = _located(complete).select(
        "vehicle_id",
        time_bucket(F.unix_micros("reading_time"), slot_us).alias("slot"),
        _cell(F.col("latitude"), cell_degrees).alias("cell_lat"),
        _cell(F.col("longitude"), cell_degrees).alias("cell_lon"),
    )
    path = new_work_dir(spark, "visits")
    visits.distinct().write.parquet(path)
    visits = spark.read.parquet(path)

    # Cells are numbered from the busiest, so a slot and a cell make one number.
    crowds = visits.groupBy(F.lit("cell").alias("input_col"), F.struct(*CELL).alias("label")).agg(F.count(F.lit(1)).alias("frequency"))
    numbers = rank_labels(crowds).select("label.*", F.col("label_index").alias("cell"))
    cells = numbers.count()
    place = (F.col("slot") * F.lit(cells) + F.col("cell")).alias("place")
    numbered = visits.join(F.broadcast(numbers) if cells <= BROADCAST_CELLS else numbers, CELL)
    blocks = max(LEAST_BLOCKS, -(-visits.count() // block_visits))
    # A vehicle's visits travel in a few arrays, each of about a week.
    block = F.pmod(F.xxhash64("vehicle_id"), F.lit(blocks)).cast("int").alias("block")
    dealt = numbered.groupBy("vehicle_id", F.floor(F.col("slot") / 1000)).agg(F.collect_list(place).alias("places")).select("vehicle_id", "places", block, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    tasks = dealt.select("vehicle_id", "places", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).groupBy("low", "high")

    def convoys(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _convoys_of_blocks(key[0].as_py(), key[1].as_py(), pa.Table.from_batches(batches), cells, block_rows, MOST_MEETINGS)

    found = tasks.applyInArrow(convoys, "a string, b string, slots long, cells long, first_slot long, last_slot long")
    start = lambda slot: F.timestamp_micros(F.col(slot) * F.lit(slot_us)).alias(slot)
    return found.select(F.least("a", "b").alias("vehicle_a"), F.greatest("a", "b").alias("vehicle_b"), "slots", "cells", start("first_slot"), start("last_slot"))


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

TRIP_FLOWS_SQL = f"""WITH r AS (
  SELECT vehicle_id, epoch_us(reading_time) AS us, odometer, floor(latitude / 0.01)::BIGINT AS lat, floor(longitude / 0.01)::BIGINT AS lon,
    row_number() OVER (PARTITION BY vehicle_id ORDER BY reading_time, odometer, latitude, longitude) AS place
  FROM ({_COMPLETE}) WHERE isfinite(latitude) AND isfinite(longitude)),
runs AS (
  SELECT *, sum(silent) OVER (PARTITION BY vehicle_id ORDER BY place) AS run
  FROM (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY vehicle_id ORDER BY place) > 1800000000 THEN 1 ELSE 0 END AS silent FROM r)),
trips AS (
  SELECT vehicle_id, arg_min(lat, place) AS from_lat, arg_min(lon, place) AS from_lon, arg_max(lat, place) AS to_lat, arg_max(lon, place) AS to_lon,
    max(us) - min(us) AS length
  FROM runs GROUP BY vehicle_id, run HAVING max(us) > min(us))
SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles, avg(length) / 60000000 AS mean_minutes
FROM trips GROUP BY ALL"""

VEHICLE_CONVOYS_SQL = f"""WITH v AS (
  SELECT DISTINCT vehicle_id, epoch_us(reading_time) // 600000000 AS slot, floor(latitude / 0.01)::BIGINT AS lat, floor(longitude / 0.01)::BIGINT AS lon
  FROM ({_COMPLETE}) WHERE isfinite(latitude) AND isfinite(longitude))
SELECT a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b, count(DISTINCT slot) AS slots, count(DISTINCT (lat, lon)) AS cells,
  make_timestamptz(min(slot) * 600000000) AS first_slot, make_timestamptz(max(slot) * 600000000) AS last_slot
FROM v a JOIN v b USING (slot, lat, lon) WHERE a.vehicle_id < b.vehicle_id
GROUP BY ALL HAVING count(DISTINCT slot) > 1 AND count(DISTINCT (lat, lon)) > 1"""
