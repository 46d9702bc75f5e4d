"""Streaming jobs over the readings topic.

Every job keeps a checkpoint, so a restart resumes from the last committed
micro-batch.  Stateless jobs use Spark's exactly-once file sink.  Stateful
jobs run a streaming aggregation in update mode and hand each micro-batch's
changed rows to a :class:`BatchLog`; the result table is the newest row per
key, read from the log's last snapshot and the batches after it.  No job uses a watermark: late readings count however
late they are, so state is kept per key (reading identity, window, vehicle,
or vehicle-and-bucket), which grows with the distinct keys, not the
records.  On a cluster, run stateful jobs with the RocksDB state store.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import finite, floor_to_micros, utc_date
from roadpulse.functions.payload import decode_messages
from roadpulse.operators.messages import COORDINATES, ingest_messages, type_decoded
from roadpulse.operators.points import STAMPED_POINT_SCHEMA, encode_points, newest_stamped, plain_fields, stamp_fields
from roadpulse.operators.scoring import PreparedModel, SpeedModel
from roadpulse.streaming.delivery import RECEIPT_SCHEMA_STRUCT
from roadpulse.operators.sequences import session_segments, sessions_from_segments
from roadpulse.operators.messages import MESSAGES_INGEST_SQL, STREAM_DEDUP_MESSAGES_SQL
from roadpulse.operators.points import SCORED_MESSAGES_SQL
from roadpulse.operators.scoring import duck_model_scores
from roadpulse.plans.classifier import SavedCongestionModel
from roadpulse.schema import MEASURES, READING_FIELDS
from roadpulse.streaming.batchlog import BatchLog
from roadpulse.streaming.dated import DatedTable

MINUTE_US = 60_000_000

AVAILABLE_NOW = {"availableNow": True}


@dataclass
class StreamJob:
    """A started streaming query with the location of what it writes."""

    query: StreamingQuery
    output: str
    logs: dict = field(default_factory=dict)
    kept: list = field(default_factory=list)  # tables cached while the job runs

    def wait(self, timeout_s: float | None = None) -> "StreamJob":
        self.query.awaitTermination(timeout_s)
        if not self.query.isActive:
            for table in self.kept:
                table.unpersist()
        if self.query.exception() is not None:
            raise self.query.exception()
        return self


def _writer(df: DataFrame, checkpoint: str, trigger: dict, mode: str):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)


def _start_logged(
    df: DataFrame,
    log: BatchLog,
    checkpoint: str,
    trigger: dict,
    mode: str = "update",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stateful job whose state is split into ``state_partitions`` parts.

    The number of state partitions is fixed when a query first starts (and
    kept in its checkpoint).  It defaults to the cluster's parallelism, one
    state partition per core, rather than the session's shuffle setting.
    Spark copies the session's settings when a query starts, so the setting
    is applied for the start only and the caller's session is left as it was.
    """
    spark = df.sparkSession
    parts = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(parts))
    try:
        return _writer(df, checkpoint, trigger, mode).foreachBatch(log.write).start()
    finally:
        spark.conf.set(key, before)


# --- stateless jobs: typed table and raw archive -----------------------------------


def ingest_stream(stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamJob:
    """Append one typed reading per record to a Parquet table (exactly once per record)."""
    typed = ingest_messages(stream)
    q = _writer(typed, checkpoint, trigger, "append").format("parquet").option("path", table).start()
    return StreamJob(q, table)


def archive_stream(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
) -> StreamJob:
    """Archive every raw record unchanged, partitioned by the UTC date of its record time."""
    archived = stream.withColumn("ingest_date", utc_date(F.col("timestamp")))
    q = (
        _writer(archived, checkpoint, trigger, "append")
        .format("parquet")
        .partitionBy("ingest_date")
        .option("path", folder)
        .start()
    )
    return StreamJob(q, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived records: coordinates, record time, record date and the raw value."""
    return spark.read.parquet(folder).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ingest_time"), "ingest_date", "value"
    )


# --- replay removal -------------------------------------------------------------------


def _objects(stream: DataFrame) -> DataFrame:
    return decode_messages(stream).filter(F.col("is_object"))


def dedup_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamJob:
    """Keep, per reading identity, the earliest record by (ingest_time, partition, offset).

    State holds one small struct per distinct reading; a replay arriving days
    later finds its identity in state and changes nothing.
    """
    firsts = _objects(stream).groupBy(*READING_FIELDS).agg(
        F.min(F.struct("ingest_time", "partition", "offset", "topic")).alias("first")
    )
    log = BatchLog(f"{output}/firsts", firsts.schema, list(READING_FIELDS))
    query = _start_logged(firsts, log, checkpoint, trigger, state_partitions=state_partitions)
    return StreamJob(query, output, {"firsts": log})


def read_dedup(spark: SparkSession, output: str, schema) -> DataFrame:
    """First sightings, typed: coordinates, record time and the typed reading."""
    firsts = BatchLog(f"{output}/firsts", schema).latest(spark, list(READING_FIELDS))
    flat = firsts.select("first.topic", "first.partition", "first.offset", "first.ingest_time", *READING_FIELDS)
    return type_decoded(flat, keep=("topic", "partition", "offset", "ingest_time")).drop("complete")


def _distinct_complete(stream: DataFrame) -> DataFrame:
    """Complete readings, each distinct reading passed on once (its first sighting)."""
    objects = _objects(stream).dropDuplicates(list(READING_FIELDS))
    typed = type_decoded(objects, keep=("topic", "partition", "offset", "ingest_time"))
    return typed.filter(F.col("complete"))


# --- windowed monitors -------------------------------------------------------------------


def congestion_window_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    window_seconds: float = 2,
    trigger: dict = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamJob:
    """Rows, congested rows and finite-speed sums per reading-time window of distinct complete readings."""
    length = int(round(window_seconds * 1_000_000))
    speed = finite(F.col("speed_kmh"))
    window_start = floor_to_micros(F.col("reading_time"), length).alias("window_start")
    agg = _distinct_complete(stream).groupBy(window_start).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("congested").cast("bigint").alias("congested_rows"),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speed_count"),
    )
    log = BatchLog(f"{output}/windows", agg.schema, ["window_start"])
    query = _start_logged(agg, log, checkpoint, trigger, state_partitions=state_partitions)
    return StreamJob(query, output, {"windows": log})


def read_congestion_windows(spark: SparkSession, output: str, schema, window_seconds: float = 2) -> DataFrame:
    length = int(round(window_seconds * 1_000_000))
    w = BatchLog(f"{output}/windows", schema).latest(spark, ["window_start"])
    return w.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(length)).alias("window_end"),
        F.col("rows").cast("bigint"),
        "congested_rows",
        F.when(F.col("speed_count") > 0, F.col("speed_sum") / F.col("speed_count")).alias("mean_speed"),
    )


def speed_quantile_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamJob:
    """Exact rows and approximate p50 / p95 of finite speeds per minute of reading time."""
    rows = _distinct_complete(stream).filter(finite(F.col("speed_kmh")).isNotNull())
    agg = rows.groupBy(floor_to_micros(F.col("reading_time"), MINUTE_US).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("speed_kmh", [0.5, 0.95], 1000).alias("q")
    )
    log = BatchLog(f"{output}/quantiles", agg.schema, ["window_start"])
    query = _start_logged(agg, log, checkpoint, trigger, state_partitions=state_partitions)
    return StreamJob(query, output, {"quantiles": log})


def read_speed_quantiles(spark: SparkSession, output: str, schema) -> DataFrame:
    q = BatchLog(f"{output}/quantiles", schema).latest(spark, ["window_start"])
    return q.select("window_start", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def lag_window_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamJob:
    """Delivery delay per minute of record time, over every record with a reading time."""
    typed = ingest_messages(stream).filter(F.col("reading_time").isNotNull())
    lag = (F.unix_micros("ingest_time") - F.unix_micros("reading_time")) / F.lit(1e6)
    agg = typed.groupBy(floor_to_micros(F.col("ingest_time"), MINUTE_US).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(lag).alias("lag_sum"),
        F.max(lag).alias("max_lag_s"),
        F.sum(F.when(lag > 60, 1).otherwise(0)).cast("bigint").alias("late_records"),
        F.sum(F.when(lag < 0, 1).otherwise(0)).cast("bigint").alias("negative_records"),
    )
    log = BatchLog(f"{output}/lag", agg.schema, ["window_start"])
    query = _start_logged(agg, log, checkpoint, trigger, state_partitions=state_partitions)
    return StreamJob(query, output, {"lag": log})


def read_lag_windows(spark: SparkSession, output: str, schema) -> DataFrame:
    w = BatchLog(f"{output}/lag", schema).latest(spark, ["window_start"])
    return w.select(
        "window_start",
        "records",
        (F.col("lag_sum") / F.col("records")).alias("mean_lag_s"),
        "max_lag_s",
        "late_records",
        "negative_records",
    )


def model_error_stream(
    stream: DataFrame,
    model: SpeedModel,
    category_index: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamJob:
    """Live error of a saved speed model per minute of reading time (distinct complete readings).

    The model's parameters are read once when the job is built; its
    dictionaries are a static table joined to each micro-batch.
    """
    scored = PreparedModel(model, category_index).score(_distinct_complete(stream))
    ok = scored.filter(finite(F.col("speed_kmh")).isNotNull() & finite(F.col("prediction")).isNotNull())
    e = F.col("prediction") - F.col("speed_kmh")
    agg = ok.groupBy(floor_to_micros(F.col("reading_time"), MINUTE_US).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        F.sum(e).alias("se"),
    )
    log = BatchLog(f"{output}/errors", agg.schema, ["window_start"])
    query = _start_logged(agg, log, checkpoint, trigger, state_partitions=state_partitions)
    return StreamJob(query, output, {"errors": log})


def read_model_error_windows(spark: SparkSession, output: str, schema) -> DataFrame:
    w = BatchLog(f"{output}/errors", schema).latest(spark, ["window_start"])
    n = F.col("rows")
    return w.select(
        "window_start",
        "rows",
        F.sqrt(F.col("sse") / n).alias("rmse"),
        (F.col("sae") / n).alias("mae"),
        (F.col("se") / n).alias("bias"),
    )


# --- per-vehicle state --------------------------------------------------------------------

LATEST_ORDER = ("reading_time", "odometer", "speed_kmh", "latitude", "longitude", "vehicle_type")


def latest_position_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamJob:
    """Per vehicle, the complete reading with the greatest time (ties as in the batch job)."""
    typed = ingest_messages(stream).filter(F.col("complete"))
    agg = typed.groupBy("vehicle_id").agg(F.max(F.struct(*LATEST_ORDER)).alias("r"))
    log = BatchLog(f"{output}/latest", agg.schema, ["vehicle_id"])
    query = _start_logged(agg, log, checkpoint, trigger, state_partitions=state_partitions)
    return StreamJob(query, output, {"latest": log})


def read_latest_positions(spark: SparkSession, output: str, schema) -> DataFrame:
    w = BatchLog(f"{output}/latest", schema).latest(spark, ["vehicle_id"])
    return w.select(
        "vehicle_id", "r.reading_time", "r.vehicle_type", "r.latitude", "r.longitude", "r.speed_kmh", "r.odometer"
    )


def session_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    gap_seconds: float = 1800,
    trigger: dict = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamJob:
    """Maintain per-vehicle, per-``gap`` segments of distinct complete readings.

    Sessions are chained from the segments when read, so a late reading that
    bridges or splits sessions simply changes the segments it falls in.
    """
    segments = session_segments(_distinct_complete(stream), gap_seconds)
    log = BatchLog(f"{output}/segments", segments.schema, ["vehicle_id", "bucket"])
    query = _start_logged(segments, log, checkpoint, trigger, state_partitions=state_partitions)
    return StreamJob(query, output, {"segments": log})


def read_sessions(spark: SparkSession, output: str, schema, gap_seconds: float = 1800) -> DataFrame:
    segments = BatchLog(f"{output}/segments", schema).latest(spark, ["vehicle_id", "bucket"])
    return sessions_from_segments(segments, gap_seconds)


# --- scoring, points and delivery ---------------------------------------------------------

SCORED_COLUMNS = ("topic", "partition", "offset", "reading_time", "vehicle_id", "vehicle_type", "prediction")


def scoring_stream(
    stream: DataFrame,
    model: SpeedModel,
    category_index: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    deliver=None,
) -> StreamJob:
    """Score every record with a saved speed model and keep a bucket of its points up to date.

    Records are decoded and typed as in batch ingest and scored as in batch
    scoring (the model's parameters and dictionary sizes are read once).
    Each micro-batch is written once to a batch log (idempotent per batch);
    the counts of records read and scored, gathered by observations on that
    write, are stored with its commit, so records dropped as undecodable or
    invalid are counted without another pass.  The points of the written
    records are then merged into the ``bucket`` log, of which a micro-batch
    rewrites only the dates it has points for (:func:`read_bucket`).  Each
    field keeps the value of its newest record, so neither the order of
    records nor a repeated micro-batch changes the result.  ``deliver``, when
    given, is called with each batch's points and id (see
    :mod:`roadpulse.streaming.delivery`) and returns receipts, which are
    logged too.

    The model's dictionaries are read once and kept while the job runs.
    """
    spark = stream.sparkSession
    entries = category_index.where(F.col("indexer_id") == model.indexer_id).persist()
    prepared = PreparedModel(model, entries)
    bucket = point_bucket(output)
    typed = type_decoded(decode_messages(stream), keep=(*COORDINATES, "ingest_time", "is_object"))
    logs = {"scored": BatchLog(f"{output}/scored", prepared.score(typed).schema)}
    if deliver is not None:
        logs["receipts"] = BatchLog(f"{output}/receipts", RECEIPT_SCHEMA_STRUCT)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen, kept = Observation(), Observation()
        counts = F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_object")).alias("undecodable")
        scored = prepared.score(batch.observe(seen, *counts)).observe(kept, F.count(F.lit(1)).alias("n"))
        written = logs["scored"].write(
            scored,
            batch_id,
            info=lambda: {
                "records": seen.get.get("n", 0),
                "undecodable": seen.get.get("undecodable", 0),
                "scored": kept.get.get("n", 0),
            },
        )
        points = encode_points(spark.read.schema(logs["scored"].schema).parquet(written), with_ingest_time=True)
        bucket.update(stamp_fields(points), lambda old, new: newest_stamped(old.unionByName(new)))
        if deliver is not None:
            logs["receipts"].write(deliver(points, batch_id), batch_id)

    q = _writer(typed, checkpoint, trigger, "append").foreachBatch(write_batch).start()
    return StreamJob(q, output, logs, [entries])


def congestion_scoring_stream(
    stream: DataFrame, model: SavedCongestionModel, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamJob:
    """Append the congestion probability and class of every record with a finite position to a Parquet table.

    The dictionaries join each micro-batch as a static table, so the job keeps no state and its file sink stores
    every record exactly once, restarts included.
    """
    scored = model.score(ingest_messages(stream, observed=False))
    scored = scored.select("topic", "partition", "offset", "reading_time", "vehicle_id", "probability", "prediction")
    q = _writer(scored, checkpoint, trigger, "append").format("parquet").option("path", table).start()
    return StreamJob(q, table)


def scoring_drops(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Per micro-batch of a scoring job: records read, scored, and dropped as undecodable or invalid."""
    info = F.from_json("info", "records bigint, scored bigint, undecodable bigint")
    counted = job.logs["scored"].commits(spark).select("batch_id", info.alias("n")).where("n.records > 0")
    invalid = F.col("n.records") - F.col("n.scored") - F.col("n.undecodable")
    return counted.select(
        "batch_id", F.col("n.records").alias("records_read"), "n.scored", "n.undecodable", invalid.alias("invalid")
    )


def read_scored(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Scored records of a scoring job: coordinates, reading time, vehicle, class, prediction."""
    return job.logs["scored"].read(spark).select(*SCORED_COLUMNS)


def point_bucket(output: str) -> DatedTable:
    """The bucket of a scoring job: one row per point, each field with the record it comes from."""
    return DatedTable(f"{output}/bucket", STAMPED_POINT_SCHEMA)


def read_bucket(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The points of a scoring job as its last finished micro-batch left them."""
    return plain_fields(point_bucket(job.output).read(spark))


# --- DuckDB reference SQL (views named after the tables) ---------------------------------
# What each stream's final table holds, computed in one batch query.

_DISTINCT_COMPLETE = f"SELECT * FROM ({STREAM_DEDUP_MESSAGES_SQL}) WHERE " + " AND ".join(
    ["reading_time IS NOT NULL", "vehicle_id IS NOT NULL", "vehicle_type IS NOT NULL"]
    + [f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASURES]
)

STREAM_CONGESTION_WINDOWS_SQL = f"""SELECT make_timestamp(w) AS window_start, make_timestamp(w + 2000000) AS window_end,
  count(*) AS rows, sum(congested) AS congested_rows, avg(speed_kmh) FILTER (WHERE isfinite(speed_kmh)) AS mean_speed
FROM (SELECT *, epoch_us(reading_time) - (epoch_us(reading_time) % 2000000) AS w FROM ({_DISTINCT_COMPLETE})) GROUP BY w"""

STREAM_VEHICLE_LATEST_SQL = f"""SELECT vehicle_id, reading_time, vehicle_type, latitude, longitude, speed_kmh, odometer
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY reading_time DESC, odometer DESC,
  speed_kmh DESC, latitude DESC, longitude DESC, vehicle_type DESC) AS rn
  FROM ({MESSAGES_INGEST_SQL}) WHERE complete) WHERE rn = 1"""

STREAM_INGEST_LAG_WINDOWS_SQL = f"""SELECT make_timestamp(w) AS window_start, count(*) AS records, avg(lag) AS mean_lag_s,
  max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 60) AS late_records, count(*) FILTER (WHERE lag < 0) AS negative_records
FROM (SELECT epoch_us(ingest_time) - (epoch_us(ingest_time) % 60000000) AS w,
        (epoch_us(ingest_time) - epoch_us(reading_time)) / 1e6 AS lag
      FROM ({MESSAGES_INGEST_SQL}) WHERE reading_time IS NOT NULL) GROUP BY w"""

STREAM_VEHICLE_SESSIONS_SQL = f"""SELECT vehicle_id, min(reading_time) AS session_start, max(reading_time) AS session_end,
  count(*) AS readings, coalesce(sum(distance) FILTER (WHERE isfinite(distance)), 0) AS distance_sum,
  avg(speed_kmh) FILTER (WHERE isfinite(speed_kmh)) AS mean_speed
FROM (SELECT *, sum(brk) OVER (PARTITION BY vehicle_id ORDER BY reading_time ROWS UNBOUNDED PRECEDING) AS s
      FROM (SELECT *, CASE WHEN lag(reading_time) OVER (PARTITION BY vehicle_id ORDER BY reading_time) IS NULL
              OR epoch_us(reading_time) - epoch_us(lag(reading_time) OVER (PARTITION BY vehicle_id ORDER BY reading_time))
                 > 1800000000 THEN 1 ELSE 0 END AS brk
            FROM ({_DISTINCT_COMPLETE})))
GROUP BY vehicle_id, s"""

STREAM_MODEL_ERROR_WINDOWS_SQL = f"""SELECT make_timestamp(w) AS window_start, count(*) AS rows,
  sqrt(avg((speed_kmh - prediction) ^ 2)) AS rmse, avg(abs(speed_kmh - prediction)) AS mae, avg(prediction - speed_kmh) AS bias
FROM (SELECT *, epoch_us(reading_time) - (epoch_us(reading_time) % 60000000) AS w
      FROM ({duck_model_scores(_DISTINCT_COMPLETE, "model_id = 'spd-20240229-a'")})
      WHERE isfinite(speed_kmh) AND isfinite(prediction)) GROUP BY w"""

STREAM_SPEED_SCORING_SQL = f"""SELECT topic, "partition", "offset", reading_time, vehicle_id, vehicle_type, prediction
FROM ({SCORED_MESSAGES_SQL})"""

ARCHIVE_MESSAGES_SQL = """SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS ingest_time,
  CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS ingest_date, value FROM messages"""
