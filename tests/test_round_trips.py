"""Round trips: CSV readings type like the Parquet copy; published messages decode to the raw texts."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse import queries as q
from roadpulse.operators import scoring
from roadpulse.operators.prepare import reading_rejects, type_readings
from roadpulse.plans import jobs
from roadpulse.schema import READING_FIELDS
from roadpulse.sources import read_raw_readings
from tests.conftest import rows_of


def test_csv_readings_type_like_parquet(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    # Spark's CSV writer trims white space unless told not to.
    raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{scratch}/readings_csv")
    from_csv = read_raw_readings(spark, f"{scratch}/readings_csv", fmt="csv")
    assert rows_of(type_readings(from_csv).collect()) == rows_of(type_readings(raw).collect())


def test_published_messages_decode_to_the_raw_texts(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    clock = F.lit(dt.datetime(2024, 3, 20, 12, 0, 0, 900000, tzinfo=dt.timezone.utc))
    messages = jobs.build_messages(raw, send_time=clock)
    jobs.publish_messages(messages, folder=f"{scratch}/topic")
    published = spark.read.parquet(f"{scratch}/topic")
    assert published.count() == raw.count()
    assert {r["ts"] for r in published.select("ts").distinct().collect()} == {1710936000}
    assert published.filter(F.col("key").isNotNull()).count() == 0
    text = F.col("value").cast("string")
    decoded = published.select(F.json_tuple(text, *READING_FIELDS, "ts"))
    want = raw.select(*[F.coalesce(F.col(c), F.lit("")) for c in READING_FIELDS], F.lit("1710936000"))
    assert rows_of(decoded.collect()) == rows_of(want.collect())
    first = published.select(text.alias("t")).first()["t"]
    assert first.startswith('{"timestamp":') and first.endswith(',"ts":1710936000}')


def test_ingest_writes_typed_rows_and_quarantine_once(spark, small_dir, scratch):
    raw = read_raw_readings(spark, f"{small_dir}/readings.parquet")
    report = jobs.ingest_readings(raw, f"{scratch}/ingest")
    typed = jobs.read_typed(spark, report.table)
    quarantine = jobs.read_quarantine(spark, report.table)
    assert report.rows_read == raw.count() == typed.count()
    assert report.quarantined == quarantine.count() == report.rows_read - report.complete
    assert rows_of(typed.collect()) == rows_of(type_readings(raw).collect())
    assert rows_of(quarantine.collect()) == rows_of(reading_rejects(raw).collect())


def test_dropped_readings_are_counted(spark, small_dir, scratch):
    model = scoring.load_speed_model(q._models(spark, small_dir), "spd-20240229-a")
    typed = q.readings_typed(spark, small_dir)
    report = jobs.score_to_table(typed, model, q._category_index(spark, small_dir), f"{scratch}/run")
    stored = spark.read.json(f"{scratch}/run/report").first()
    assert (stored.readings, stored.scored, stored.dropped) == (report.readings, report.scored, report.dropped)
    assert stored.readings == typed.count() and stored.scored == spark.read.parquet(f"{scratch}/run/scores").count() < stored.readings
