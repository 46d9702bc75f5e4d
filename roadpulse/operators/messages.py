"""Message records: decoding, typing, quarantine, replay removal and delivery delay.

Records carry the coordinates ``(topic, partition, offset)`` and the record
time (``ingest_time``).  A reading's identity is its ten decoded texts
(NULL equal to NULL); replays and producer retries share it.  Replay
removal and reporting are grouped aggregates whose functions combine
map-side (min of a struct, counts), so a reading replayed many times costs
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.payload import decode_messages
from roadpulse.operators.prepare import completeness, congestion_flag, duck_typed, observe_typing, typed_fields
from roadpulse.schema import READING_FIELDS, TYPED_COLUMNS

COORDINATES = ("topic", "partition", "offset")

# Delivery-delay buckets: name and lower bound in seconds, ascending; each
# bucket ends where the next begins.
LAG_BUCKETS = (
    ("negative", None),
    ("0-1s", 0),
    ("1-10s", 1),
    ("10s-1min", 10),
    ("1-10min", 60),
    ("10min-1h", 600),
    ("1h+", 3600),
)


def parse_messages(records: DataFrame) -> DataFrame:
    """Record coordinates, ``is_object`` and the ten decoded texts."""
    return decode_messages(records).select(*COORDINATES, "is_object", *READING_FIELDS)


def type_decoded(
    decoded: DataFrame, keep=("topic", "partition", "offset", "ingest_time", "send_ts"), observed: bool = True
) -> DataFrame:
    """Type decoded texts exactly as readings are typed, keeping the listed columns.

    ``observed`` as in :func:`roadpulse.operators.prepare.type_readings`.
    """
    keep = list(keep)
    typed = decoded.select(*keep, *typed_fields())
    typed = typed.select(
        *keep,
        *TYPED_COLUMNS[:-1],
        congestion_flag(F.col("speed_kmh")).alias("congested"),
        completeness().alias("complete"),
    )
    return observe_typing(typed, "messages_typed") if observed else typed


def ingest_messages(records: DataFrame, observed: bool = True) -> DataFrame:
    """One typed reading per record, with coordinates, record time and send time."""
    return type_decoded(decode_messages(records), observed=observed)


def message_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be scored, with the first reason that applies and the raw text.

    Reasons, in order: ``no_value`` (NULL or empty value), ``malformed`` (not a
    JSON object), ``incomplete`` (decodes to an incomplete reading).
    """
    decoded = decode_messages(records, carry={"raw_text": F.col("value").cast("string")})
    typed = type_decoded(decoded, keep=(*COORDINATES, "ingest_time", "is_object", "raw_text"))
    reason = (
        F.when(F.col("raw_text").isNull() | (F.col("raw_text") == ""), "no_value")
        .when(~F.col("is_object"), "malformed")
        .when(~F.col("complete"), "incomplete")
    )
    return typed.select(*COORDINATES, "ingest_time", reason.alias("reason"), "raw_text").filter(
        F.col("reason").isNotNull()
    )


def first_sightings(decoded: DataFrame) -> DataFrame:
    """One row per reading identity among JSON-object records: its earliest record and copies.

    The earliest record is the smallest (ingest_time, partition, offset).
    Columns: the ten texts, ``first`` (a struct of ingest_time, partition,
    offset, topic), ``last_ingest_time`` and ``copies``.
    """
    objects = decoded.filter(F.col("is_object"))
    return objects.groupBy(*READING_FIELDS).agg(
        F.min(F.struct("ingest_time", "partition", "offset", "topic")).alias("first"),
        F.max("ingest_time").alias("last_ingest_time"),
        F.count(F.lit(1)).alias("copies"),
    )


DEDUP_COLUMNS = ("topic", "partition", "offset", "ingest_time", *TYPED_COLUMNS[:-1])


def dedup_messages(records: DataFrame) -> DataFrame:
    """The first record of each distinct reading, typed, with its number of copies."""
    firsts = first_sightings(decode_messages(records)).select(
        "first.topic", "first.partition", "first.offset", "first.ingest_time", *READING_FIELDS, "copies"
    )
    return type_decoded(firsts, keep=("topic", "partition", "offset", "ingest_time", "copies")).select(
        *DEDUP_COLUMNS, "copies"
    )


def replay_report(records: DataFrame) -> DataFrame:
    """Per decoded vehicle text (NULL is a group): records, readings, repeats and the longest repeat delay."""
    firsts = first_sightings(decode_messages(records))
    delay = (F.unix_micros("last_ingest_time") - F.unix_micros(F.col("first.ingest_time"))) / F.lit(1e6)
    per_identity = firsts.select(F.col("id").alias("vehicle_id"), "copies", delay.alias("delay"))
    agg = per_identity.groupBy("vehicle_id").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("readings"),
        F.max("delay").alias("max_delay_s"),
    )
    return agg.select(
        "vehicle_id",
        "records",
        "readings",
        (F.col("records") - F.col("readings")).alias("repeats"),
        F.when(F.col("records") > F.col("readings"), F.col("max_delay_s")).otherwise(F.lit(0.0)).alias("max_delay_s"),
    )


def _lag_bucket(lag_us):
    expr = F.lit(LAG_BUCKETS[0][0])
    for name, lower in LAG_BUCKETS[1:]:
        expr = F.when(lag_us >= F.lit(lower * 1_000_000), F.lit(name)).otherwise(expr)
    return expr


def ingest_lag_histogram(typed_records: DataFrame) -> DataFrame:
    """Records per delivery-delay bucket (all seven buckets, empty ones with 0) and their share.

    The bucket list is a seven-row dimension joined to the per-bucket counts.
    """
    rows = typed_records.filter(F.col("reading_time").isNotNull())
    lag_us = F.unix_micros("ingest_time") - F.unix_micros("reading_time")
    counts = rows.groupBy(_lag_bucket(lag_us).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    spark = typed_records.sparkSession
    buckets = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(LAG_BUCKETS)], "ord int, bucket string")
    joined = F.broadcast(buckets).join(counts, "bucket", "left").select(
        "ord", "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("records")
    )
    total = F.sum("records").over(Window.partitionBy(F.lit(0)))
    return joined.select(
        "bucket", "records", F.when(total > 0, F.col("records") / total).alias("share"), "ord"
    ).orderBy("ord").drop("ord")


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

_DUCK_FIELD = "NULLIF(json_extract_string(vj, '$.{k}'), '') AS \"{k}\""

DECODED_MESSAGES_SQL = f"""SELECT topic, "partition", "offset", ingest_time, is_object,
  {", ".join(_DUCK_FIELD.format(k=k) for k in READING_FIELDS)},
  CASE WHEN regexp_full_match(json_extract_string(vj, '$.ts'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(vj, '$.ts') AS BIGINT) END AS send_ts, v AS raw_text
FROM (SELECT *, CASE WHEN is_object THEN v END AS vj FROM (
      SELECT *, coalesce(json_type(CASE WHEN v <> '' AND json_valid(v) THEN v END) = 'OBJECT', false) AS is_object
      FROM (SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS ingest_time,
              decode(value) AS v FROM messages)))"""

PARSE_MESSAGES_SQL = f"""SELECT topic, "partition", "offset", is_object, {", ".join(f'"{k}"' for k in READING_FIELDS)}
FROM ({DECODED_MESSAGES_SQL})"""

TYPED_MESSAGES_SQL = duck_typed(f"({DECODED_MESSAGES_SQL})", keep='topic, "partition", "offset", ingest_time, send_ts')

MESSAGES_INGEST_SQL = TYPED_MESSAGES_SQL

MESSAGES_REJECTS_SQL = f"""SELECT topic, "partition", "offset", ingest_time,
  CASE WHEN raw_text IS NULL OR raw_text = '' THEN 'no_value' WHEN NOT is_object THEN 'malformed'
       WHEN NOT complete THEN 'incomplete' END AS reason, raw_text
FROM ({duck_typed(f"({DECODED_MESSAGES_SQL})", keep='topic, "partition", "offset", ingest_time, is_object, raw_text')})
WHERE raw_text IS NULL OR raw_text = '' OR NOT is_object OR NOT complete"""

_IDENTITY = ", ".join(f'"{k}"' for k in READING_FIELDS)

_FIRST_SIGHTINGS = f"""SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY ingest_time, "partition", "offset") AS rn,
    count(*) OVER (PARTITION BY {_IDENTITY}) AS copies
  FROM ({DECODED_MESSAGES_SQL}) WHERE is_object) WHERE rn = 1"""

MESSAGES_DEDUP_SQL = f"""SELECT topic, "partition", "offset", ingest_time, reading_time, vehicle_id, vehicle_type,
  latitude, longitude, speed_kmh, acceleration, distance, odometer, pos, copies
FROM ({duck_typed(f"({_FIRST_SIGHTINGS})", keep='topic, "partition", "offset", ingest_time, copies')})"""

STREAM_DEDUP_MESSAGES_SQL = f"""SELECT topic, "partition", "offset", ingest_time, reading_time, vehicle_id, vehicle_type,
  latitude, longitude, speed_kmh, acceleration, distance, odometer, pos, congested
FROM ({duck_typed(f"({_FIRST_SIGHTINGS})", keep='topic, "partition", "offset", ingest_time')})"""

REPLAY_REPORT_SQL = f"""SELECT vehicle_id, sum(n) AS records, count(*) AS readings, sum(n) - count(*) AS repeats,
  CASE WHEN sum(n) > count(*) THEN max(delay) ELSE 0.0 END AS max_delay_s
FROM (SELECT id AS vehicle_id, count(*) AS n,
        (epoch_us(max(ingest_time)) - epoch_us(min(ingest_time))) / 1e6 AS delay
      FROM ({DECODED_MESSAGES_SQL}) WHERE is_object GROUP BY {_IDENTITY})
GROUP BY vehicle_id"""

INGEST_LAG_HISTOGRAM_SQL = f"""WITH lags AS (
  SELECT epoch_us(ingest_time) - epoch_us(reading_time) AS lag FROM ({TYPED_MESSAGES_SQL}) WHERE reading_time IS NOT NULL),
b AS (SELECT * FROM (VALUES ('negative', -9e18, 0), ('0-1s', 0, 1e6), ('1-10s', 1e6, 1e7), ('10s-1min', 1e7, 6e7),
        ('1-10min', 6e7, 6e8), ('10min-1h', 6e8, 3.6e9), ('1h+', 3.6e9, 9e18)) t(bucket, lo, hi))
SELECT bucket, count(lag) AS records,
  CASE WHEN (SELECT count(*) FROM lags) > 0 THEN count(lag) / (SELECT count(*) FROM lags) END AS share
FROM b LEFT JOIN lags ON lag >= lo AND lag < hi GROUP BY bucket"""
