"""Plan checks: the hot paths stay in the JVM and read only the columns they need."""

import pytest
from pyspark.sql import functions as F

from roadpulse import queries as q
from roadpulse.operators import dictionary
from tests.conftest import rows_of


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(q.parse_time(spark, small_dir))
    assert "ReadSchema: struct<timestamp:string>" in plan


def test_summaries_aggregate_partially_before_the_shuffle(spark, small_dir):
    for query in (q.congestion_rate_by_type, q.vehicle_latest_position, q.messages_dedup):
        plan = _plan(query(spark, small_dir))
        assert "partial_" in plan


def test_large_dictionaries_are_looked_up_without_a_shuffle_by_hot_labels(spark, small_dir, monkeypatch):
    want = rows_of(q.index_apply(spark, small_dir).collect())
    monkeypatch.setattr(dictionary, "BROADCAST_LABELS", 5)
    applied = q.index_apply(spark, small_dir)
    assert rows_of(applied.collect()) == want
    plan = applied._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(vehicle_type" not in plan


def test_only_readings_with_rare_labels_are_shuffled(spark, small_dir, monkeypatch):
    monkeypatch.setattr(dictionary, "BROADCAST_LABELS", 5)
    # Made up: one label in 1000 is beyond the first five.
    labels = spark.createDataFrame([("id", f"v{i}", i) for i in range(40)], "input_col string, label string, label_index int")
    rows = spark.range(20_000).select(F.when(F.col("id") % 1000 == 0, "v30").otherwise("v1").alias("id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = dictionary.lookup_index(rows, labels, "id", F.col("id"), "n")
        assert {(r.n, r["count"]) for r in found.groupBy("n").count().collect()} == {(1.0, 19_980), (30.0, 20)}
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "isnull" in plan and "Union" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
