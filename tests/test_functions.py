"""Edge cases of number, time and payload typing, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse import queries as q
from roadpulse.functions import (
    format_batch_time,
    format_stream_time,
    parse_number,
    parse_reading_time,
    parse_reading_time_lenient,
)
from roadpulse.functions.payload import decode_messages
from roadpulse.schema import MESSAGE_SCHEMA

UTC = dt.timezone.utc


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_parse_number_accepts_decimals_exponents_and_specials(spark):
    texts = ["1.5", " 12.5 ", "\t-3", "1e1", "1.", ".5", "NaN", "Infinity", "-Infinity", "+2E-1"]
    got = [r[0] for r in _one_col(spark, texts).select(parse_number(F.col("t"))).collect()]
    assert got[:6] == [1.5, 12.5, -3.0, 10.0, 1.0, 0.5]
    assert got[6] != got[6]
    assert got[7] == float("inf") and got[8] == float("-inf")
    assert got[9] == 0.2


def test_parse_number_rejects_junk(spark):
    texts = ["", None, "n/a", "north", "-", "39,7712", "1.5d", "inf", "0x10", "1 2"]
    got = [r[0] for r in _one_col(spark, texts).select(parse_number(F.col("t"))).collect()]
    assert got == [None] * len(texts)


def test_strict_time_applies_offsets_and_rejects_other_forms(spark):
    texts = [
        "2024-03-01T01:00:00.000-07:00",
        "2024-03-01T08:00:00.000Z",
        "2024-03-01T08:00:00.5Z",
        "2024-03-01T08:00:00Z",
        "2024-03-01T08:00:00.123456Z",
        "2024-03-01 08:00:00.000Z",
        " 2024-03-01T08:00:00.000Z",
        "2024-13-45T99:99:99.000Z",
        "2024-02-30T08:00:00.000Z",
        "1709280000",
        "yesterday",
        "",
        None,
    ]
    df = _one_col(spark, texts).select(F.unix_micros(parse_reading_time(F.col("t"))).alias("us"))
    got = [r[0] for r in df.collect()]
    eight = int(dt.datetime(2024, 3, 1, 8, tzinfo=UTC).timestamp()) * 1_000_000
    assert got[0] == eight and got[1] == eight
    assert got[2] == eight + 500_000
    assert got[3:] == [None] * (len(texts) - 3)


def test_time_results_do_not_depend_on_session_zone(spark):
    texts = ["2024-03-01T23:30:00.250-07:00", "2024-03-01 23:30:00"]
    df = _one_col(spark, texts)
    cols = [
        F.unix_micros(parse_reading_time(F.col("t"))),
        F.unix_micros(parse_reading_time_lenient(F.col("t"))),
        format_batch_time(parse_reading_time(F.col("t"))),
        format_stream_time(parse_reading_time_lenient(F.col("t"))),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = df.select(*cols).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = df.select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
    assert utc[0][2] == "03-02-2024 06:30:00"
    assert utc[1][3] == "2024-03-01 23:30:00"


def test_lenient_time_accepts_everything_strict_accepts(spark):
    texts = ["2024-03-01T01:00:00.1-07:00", "2024-03-01T08:00:00.123Z", " 2024-03-01 08:00:00.123456 ", "2024-03-01T08:00:00"]
    df = _one_col(spark, texts).select(
        F.unix_micros(parse_reading_time(F.col("t"))).alias("s"), F.unix_micros(parse_reading_time_lenient(F.col("t"))).alias("l")
    )
    rows = df.collect()
    assert rows[0]["s"] == rows[0]["l"] and rows[1]["s"] == rows[1]["l"]
    assert rows[2]["s"] is None and rows[2]["l"] % 1_000_000 == 123456
    assert rows[3]["l"] == int(dt.datetime(2024, 3, 1, 8, tzinfo=UTC).timestamp()) * 1_000_000


def test_decode_messages_edge_payloads(spark):
    # Payloads made up for the test: numbers, missing keys, junk and empty values.
    values = [
        b'{"id": 1.50, "type": "", "speed_kmh": null, "ts": "1709280000", "heading": 3}',
        b'{\n  "id": "veh_\\u00e9"\n}',
        b'{bad',
        b"[1, 2]",
        b"",
        None,
    ]
    rows = [(None, v, "t", 0, i, dt.datetime(2024, 3, 1, tzinfo=UTC), 0) for i, v in enumerate(values)]
    out = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r["is_object"] for r in out] == [True, True, False, False, False, False]
    assert out[0]["id"] == "1.5" and out[0]["type"] is None and out[0]["speed_kmh"] is None
    assert out[0]["send_ts"] == 1709280000
    assert out[1]["id"] == "veh_é"
    assert all(r["id"] is None for r in out[2:])


def test_hour_day_and_text_jobs_do_not_depend_on_session_zone(spark, small_dir):
    def snapshot():
        return (
            sorted(tuple(r) for r in q.congestion_by_hour(spark, small_dir).collect()),
            sorted(tuple(r) for r in q.vehicle_daily_distance(spark, small_dir).collect()),
            sorted(tuple(r)[2:] for r in q.format_time(spark, small_dir).collect() if r[1] is not None),
        )

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
