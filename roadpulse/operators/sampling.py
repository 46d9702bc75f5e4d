"""Reproducible splits, samples and previews.

A row's fate is a hash of the seed, the row's content and its copy number
among identical rows, so it does not depend on partitioning or order, and
identical rows are decided independently.  Copy numbers come from counting
identical rows (combined map-side, so a hot group of copies costs one
aggregate row) and re-emitting each group's copies in bounded chunks, which
are spread over tasks before the copies are generated.  No window is built
over a group of copies and no group is held in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.prepare import COMPLETE_READINGS_SQL as _COMPLETE

# Copies of one row generated by one task at most.
COPY_CHUNK = 100_000

_TWO_POW_53 = float(2**53)


def number_copies(df: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Every row once, with ``_copy`` = 1..c among its c identical copies.

    Rows are grouped by all columns (NULL equal to NULL) and counted, with
    map-side combining.  Groups of at most ``chunk`` copies are expanded where
    they were counted; larger groups are first cut into chunks of ``chunk``
    copies, which are spread over tasks by (row, chunk) before expanding, so
    no task generates more than ``chunk`` copies of one row.  Only those rare
    large groups pay for the extra shuffle.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    small = counted.filter(F.col("_c") <= F.lit(chunk)).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("_c"))).alias("_copy")
    )
    chunks = counted.filter(F.col("_c") > F.lit(chunk)).select(
        *cols,
        "_c",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / F.lit(chunk)))).alias("_chunk"),
    )
    spread = chunks.repartition(F.xxhash64(*cols, F.col("_chunk")))
    first = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    last = F.least(F.col("_c"), (F.col("_chunk") + F.lit(1)) * F.lit(chunk))
    large = spread.select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))
    return small.unionByName(large)


def row_uniform(columns: list[str], seed: int, copy: Column | None = None) -> Column:
    """A uniform number in [0, 1) from the seed, the listed columns and the copy number (``_copy``)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) for c in columns], F.col("_copy") if copy is None else copy)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def train_test_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Every row once with ``split`` = 'train' (probability ``train_fraction``) or 'test'."""
    cols = df.columns
    numbered = number_copies(df)
    u = row_uniform(cols, seed)
    return numbered.select(*cols, F.when(u < F.lit(train_fraction), "train").otherwise("test").alias("split"))


def split_by_content(df: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Every row with ``split``, decided by the row's content alone.

    It needs no shuffle, and identical rows fall on one side, so no test row
    was seen in training.
    """
    u = row_uniform(df.columns, seed, copy=F.lit(0))
    return df.withColumn("split", F.when(u < F.lit(train_fraction), "train").otherwise("test"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows kept independently with probability ``fraction``, reproducibly."""
    cols = df.columns
    numbered = number_copies(df)
    return numbered.filter(row_uniform(cols, seed) < F.lit(fraction)).select(*cols)


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by the given ascending order (a distributed top-k)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

PREVIEW_READINGS_SQL = f"""SELECT * FROM ({_COMPLETE})
ORDER BY reading_time, vehicle_id, vehicle_type, latitude, longitude, speed_kmh, acceleration, distance, odometer, pos,
  congested LIMIT 20"""
