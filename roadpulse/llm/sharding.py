"""A uniform random shuffle of a table into shards whose sizes differ by one row at most.

How many rows of each partition go to each shard is drawn first: such a matrix
of exact counts follows the multivariate hypergeometric law.  Each partition
then permutes its rows and deals them out by those counts, and each shard
permutes what it received.  Shards are cut into bins of bounded size, so that
no task orders a whole shard, and the size of every bin is known beforehand.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir

_NUMPY_LIMIT = 10**9  # NumPy's hypergeometric sampler takes smaller populations only


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """Of ``n`` rows drawn from ``good + bad``, how many are good."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, n))
    # Weights relative to the mode, over all counts with more than a vanishing chance.
    total = good + bad
    mode = (n + 1) * (good + 1) // (total + 2)
    spread = int(12 * math.sqrt(n * (good / total) * (bad / total))) + 20
    k = np.arange(max(0, n - bad, mode - spread), min(good, n, mode + spread) + 1, dtype=float)
    ratio = (good - k[:-1]) * (n - k[:-1]) / ((k[:-1] + 1) * (bad - n + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1])])


def _split(bins: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` rows fall in each bin, if the bins are filled at random to ``bins``."""
    out, rest = np.zeros_like(bins), int(bins.sum())
    if rest < _NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(bins, n, method="marginals")
    for i, size in enumerate(bins):
        rest -= int(size)
        out[i] = _draw(rng, int(size), rest, n)
        n -= int(out[i])
    return out


def partition_counts(sizes: np.ndarray, bins: np.ndarray, part: int, seed: int) -> np.ndarray:
    """Row ``part`` of the matrix of partition-to-bin counts.

    Its rows sum to ``sizes`` and its columns to ``bins``.  Halving the
    partitions again and again gives one row without the others, so each task
    draws its own, always the same for the same seed.
    """
    low, high, left = 0, len(sizes), bins
    while high - low > 1:
        mid = (low + high) // 2
        first = _split(left, int(sizes[low:mid].sum()), np.random.default_rng([seed, low, high]))
        low, high, left = (low, mid, first) if part < mid else (mid, high, left - first)
    return left


def shuffle_into_shards(df: DataFrame, shards: int = 24, seed: int = 17, bin_rows: int = 250_000) -> DataFrame:
    """Every row of ``df`` with its ``shard`` and its ``slot`` there, gapless from 0.

    All placements with shard sizes at most one apart are equally likely.  Row
    contents play no part: repeated rows, NULLs and empty texts are dealt like
    any others.  Columns already called ``shard`` or ``slot`` are replaced.
    An empty table gives an empty result.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    # A written table fixes which rows a partition has, whatever executor is lost later.
    path = new_work_dir(spark, "shuffle")
    df.select(F.struct(*[f"`{c}`" for c in kept]).alias("row"), F.monotonically_increasing_id().alias("place")).write.parquet(path)
    placed = spark.read.parquet(path)
    part = F.shiftright("place", 33)
    counted = sorted(placed.groupBy(part.alias("part")).count().collect())
    parts, sizes = np.array([r[0] for r in counted], np.int64), np.array([r[1] for r in counted], np.int64)
    rows = int(sizes.sum())
    per_shard = [rows // shards + (s < rows % shards) for s in range(shards)]
    cuts = max(1, math.ceil(max(per_shard) / bin_rows))
    bins = np.array([n // cuts + (b < n % cuts) for n in per_shard for b in range(cuts)], np.int64)
    first_slot = np.concatenate([np.cumsum(bins[s * cuts : (s + 1) * cuts]) - bins[s * cuts : (s + 1) * cuts] for s in range(shards)])

    @F.pandas_udf("struct<bin:int,first:long,turn:double>")
    def deal(place: pd.Series) -> pd.DataFrame:
        place = place.to_numpy()
        out = pd.DataFrame({"bin": np.zeros(len(place), np.int32), "first": np.zeros(len(place), np.int64), "turn": np.zeros(len(place))})
        for p in np.unique(place >> 33):
            mine = place >> 33 == p
            bin_of_row, turn = dealt(int(np.searchsorted(parts, p)))
            at = place[mine] & ((1 << 33) - 1)
            out.loc[mine, "bin"] = bin_of_row[at]
            out.loc[mine, "first"] = first_slot[bin_of_row[at]]
            out.loc[mine, "turn"] = turn[at]
        return out

    def dealt(index: int) -> tuple[np.ndarray, np.ndarray]:
        """The bins of a partition's rows in order, and a random number for each."""
        if index not in recent:
            recent.clear()
            rng = np.random.default_rng([seed, index])
            bin_of_row = np.repeat(np.arange(len(bins), dtype=np.int32), partition_counts(sizes, bins, index, seed))
            recent[index] = rng.permutation(bin_of_row), rng.random(len(bin_of_row))
        return recent[index]

    recent: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    order = Window.partitionBy("to.bin").orderBy("to.turn", "place")
    return placed.withColumn("to", deal("place")).select(
        "row.*",
        F.expr(f"int(to.bin div {cuts})").alias("shard"),
        (F.col("to.first") + F.row_number().over(order) - 1).alias("slot"),
    )
