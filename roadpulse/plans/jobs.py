"""Batch jobs that write tables: readings ingest, publishing and batch scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.payload import encode_reading_json
from roadpulse.operators.prepare import problem_list, type_readings
from roadpulse.operators.scoring import SpeedModel, score_speed
from roadpulse.schema import DEFAULT_TOPIC, READING_FIELDS, TYPED_COLUMNS


@dataclass
class IngestReport:
    """Where an ingest wrote, and how many rows went where."""

    table: str
    rows_read: int
    complete: int
    quarantined: int


def ingest_readings(raw: DataFrame, table: str) -> IngestReport:
    """Type every raw reading into one table, partitioned by ``complete``.

    One scan and one write: complete rows land in ``complete=true``;
    incomplete rows land in ``complete=false`` together with their raw texts
    and the names of the fields that failed, which makes that partition the
    quarantine table (see :func:`read_typed` and :func:`read_quarantine`).
    Counts come from an observation on the write.
    """
    seen = Observation("readings_ingest")
    typed = type_readings(raw, keep_raw=True)
    bad = ~F.col("complete")
    rows = typed.select(
        *TYPED_COLUMNS,
        "complete",
        *[F.when(bad, F.col(f"raw_{f}")).alias(f"raw_{f}") for f in READING_FIELDS],
        F.when(bad, problem_list()).alias("problems"),
    ).observe(
        seen,
        F.count(F.lit(1)).alias("rows_read"),
        F.sum(F.when(F.col("complete"), 1).otherwise(0)).alias("complete"),
    )
    rows.write.mode("errorifexists").partitionBy("complete").parquet(table)
    metrics = seen.get
    complete = int(metrics["complete"] or 0)
    return IngestReport(table, int(metrics["rows_read"]), complete, int(metrics["rows_read"]) - complete)


def _complete_flag() -> Column:
    # Partition values read back as text.
    return F.col("complete").cast("string") == F.lit("true")


def read_typed(spark: SparkSession, table: str) -> DataFrame:
    """The typed rows of an ingest table, with the ``complete`` flag."""
    return spark.read.parquet(table).select(*TYPED_COLUMNS, _complete_flag().alias("complete"))


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The quarantined raw rows of an ingest table, with the fields that failed."""
    return (
        spark.read.parquet(table)
        .filter(~_complete_flag())
        .select(*[F.col(f"raw_{f}").alias(f) for f in READING_FIELDS], "problems")
    )


def build_messages(raw: DataFrame, topic: str = DEFAULT_TOPIC, send_time: Column | None = None) -> DataFrame:
    """One unkeyed JSON message per raw reading, stamped with the send time in epoch seconds.

    ``send_time`` is the clock (a timestamp column); it defaults to the query's
    current time, which Spark fixes once per query.
    """
    clock = F.current_timestamp() if send_time is None else send_time
    ts = F.unix_seconds(clock.cast("timestamp"))
    return raw.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_reading_json(ts).cast("binary").alias("value"),
        ts.alias("ts"),
    )


def publish_messages(messages: DataFrame, kafka: dict | None = None, folder: str | None = None) -> None:
    """Write messages to a Kafka topic (``kafka`` options) or, offline, to a folder of message files."""
    if kafka:
        writer = messages.select("topic", "key", "value").write.format("kafka")
        for k, v in kafka.items():
            writer = writer.option(k, v)
        writer.save()
    elif folder:
        messages.write.mode("errorifexists").parquet(folder)
    else:
        raise ValueError("give Kafka options or a folder")


@dataclass
class ScoringReport:
    readings: int
    scored: int

    @property
    def dropped(self) -> int:
        return self.readings - self.scored


def score_to_table(typed: DataFrame, model: SpeedModel, category_index: DataFrame, folder: str) -> ScoringReport:
    """Score typed readings with a saved model into ``folder``/scores, and count those dropped for invalid features.

    The counts come from the same pass and are stored in ``folder``/report.
    """
    seen = Observation("readings_in")
    kept = Observation("readings_scored")
    scored = score_speed(typed.observe(seen, F.count(F.lit(1)).alias("n")), model, category_index)
    scored.observe(kept, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{folder}/scores")
    report = ScoringReport(int(seen.get["n"]), int(kept.get["n"]))
    counts = [(model.model_id, report.readings, report.scored, report.dropped)]
    table = typed.sparkSession.createDataFrame(counts, "model_id string, readings bigint, scored bigint, dropped bigint")
    table.coalesce(1).write.mode("errorifexists").json(f"{folder}/report")
    return report
