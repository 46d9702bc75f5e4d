"""Inputs as they arrive: tables of many files, CSV files with headers of their own, messages that are not one object."""

import os

from pyspark.sql import functions as F

from roadpulse import queries
from roadpulse.functions.payload import decode_messages
from roadpulse.schema import READING_FIELDS
from roadpulse.sources.tables import first_lines, read_headered_csv


def test_csv_columns_are_found_by_each_header(spark, scratch):
    with open(f"{scratch}/a.csv", "w", newline="") as f:
        f.write('id,timestamp,more\nveh_1, t1 ,x\n"a ""b"",\nc","",y\n')
    with open(f"{scratch}/b.csv", "w", newline="") as f:
        f.write("timestamp,id\nt2,veh_2\n,\n")
    rows = read_headered_csv(spark, scratch, ["timestamp", "id", "speed_kmh"], multi_line=True).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(" t1 ", "veh_1", None), (None, 'a "b",\nc', None), ("t2", "veh_2", None), (None, None, None)], key=repr
    )


def test_a_large_csv_file_is_read_by_many_tasks(spark, scratch):
    lines = [f'veh_{i},"a, ""{i}""",{i % 7 or ""}' for i in range(5000)]
    with open(f"{scratch}/one.csv", "w") as f:
        f.write("\n".join(["id,note,pos", *lines]))
    with open(f"{scratch}/two.csv", "w") as f:
        f.write("pos,id\n9,last")
    assert sorted(first_lines(spark, scratch).values()) == ["id,note,pos", "pos,id"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_headered_csv(spark, scratch, ["id", "pos"])
        assert rows.rdd.getNumPartitions() > 5
        want = [(f"veh_{i}", str(i % 7) if i % 7 else None) for i in range(5000)] + [("last", "9")]
        assert sorted(map(tuple, rows.collect())) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_a_single_json_object_is_a_message(spark):
    # Made up: damaged and near-miss payloads beside good ones.
    texts = {'{"id":"a"}': True, ' {"id":{"x":[1]}} ': True, "{}": True, '{"id":"a"} x': False, '{"id":"a"}{"id":"b"}': False, '{"id":"a"},{"id":"b"}': False, "{'id':'a'}": False, "[1]": False, "": False, "null": False}
    rows = spark.createDataFrame([(t.encode(), t) for t in texts], "value binary, t string").select(
        "value", F.col("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).alias("offset"), F.current_timestamp().alias("timestamp")
    )
    assert {r.topic: r.is_object for r in decode_messages(rows).collect()} == texts
    assert set(READING_FIELDS) <= set(decode_messages(rows).columns)
