"""Laws of splitting, sampling, sketches and quarantine, checked on the small tables and built rows."""

import math
import os

from pyspark.sql import functions as F

from roadpulse import queries as q
from roadpulse.operators import sampling
from roadpulse.operators.prepare import reading_rejects
from roadpulse.sources import read_raw_readings


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark, small_dir):
    complete = q.drop_incomplete(spark, small_dir)
    a = sampling.train_test_split(complete, 0.8, 42)
    b = sampling.train_test_split(complete.repartition(7).orderBy(F.rand(3)), 0.8, 42)
    assert _rows(a) == _rows(b)
    assert sorted(tuple(r)[:-1] for r in a.collect()) == _rows(complete)
    other = sampling.train_test_split(complete, 0.8, 7)
    assert _rows(other) != _rows(a)


def test_identical_rows_are_split_independently(spark):
    df = spark.createDataFrame([(1, "x")] * 400, "a int, b string")
    splits = [r["split"] for r in sampling.train_test_split(df, 0.8, 42).collect()]
    assert len(splits) == 400
    assert 250 < splits.count("train") < 370


def test_split_share_is_close_to_fraction(spark, data_root):
    complete = q.drop_incomplete(spark, os.path.join(data_root, "sf0.01"))
    counts = {r["split"]: r["count"] for r in sampling.train_test_split(complete).groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total > 10_000 and abs(counts["train"] / total - 0.8) <= 0.01


def test_sample_is_reproducible_and_within_bounds(spark, data_root):
    complete = q.drop_incomplete(spark, os.path.join(data_root, "sf0.01"))
    n = complete.count()
    s1 = sampling.sample_rows(complete, 0.01, 42)
    s2 = sampling.sample_rows(complete.repartition(5), 0.01, 42)
    assert _rows(s1) == _rows(s2)
    k = s1.count()
    assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert set(_rows(s1)) <= set(_rows(complete))


def test_rejects_and_complete_rows_cover_the_input_once(spark, small_dir):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    assert reading_rejects(raw).count() + q.drop_incomplete(spark, small_dir).count() == raw.count()


def test_large_groups_of_copies_are_numbered_in_chunks(spark):
    # 2,500 copies of one row and a few distinct rows, with a chunk of 1,000 copies.
    rows = [(1, "hot")] * 2500 + [(i, "cold") for i in range(5)]
    df = spark.createDataFrame(rows, "a int, b string")
    numbered = sampling.number_copies(df, chunk=1000).collect()
    hot = sorted(r["_copy"] for r in numbered if r["b"] == "hot")
    assert hot == list(range(1, 2501))
    assert sorted(r["_copy"] for r in numbered if r["b"] == "cold") == [1] * 5
