"""Batch readers.

Raw readings are read as text only, never with type inference: typing is
explicit (see :mod:`roadpulse.operators.prepare`).  Parquet scans keep
projection and filter push-down, so callers should select and filter on the
returned frame rather than after a collect.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadpulse.schema import MESSAGE_SCHEMA, READING_FIELDS


def read_raw_readings(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """The readings file as ten nullable strings.

    ``fmt`` is ``parquet`` (a table of strings) or ``csv`` (see :func:`read_headered_csv`).
    """
    if fmt == "csv":
        return read_headered_csv(spark, path, READING_FIELDS, multi_line)
    if fmt == "parquet":
        return spark.read.parquet(path).select(*[f"`{c}`" for c in READING_FIELDS])
    raise ValueError(f"unsupported readings format: {fmt}")


def first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of every file below ``path``; only the beginnings of the files are read."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.slice(0, 1)
            return  # Spark stops reading the file here

    # Files are neither cut nor put together, so a task begins where its file does.
    whole = str(1 << 40)
    settings = {"spark.sql.files.maxPartitionBytes": whole, "spark.sql.files.openCostInBytes": whole}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
        return {row["file"]: row["value"] for row in lines.mapInArrow(first, "file string, value string").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_headered_csv(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str], multi_line: bool = False) -> DataFrame:
    """The named ``columns`` of a CSV file or folder as text, found by each file's own header.

    Files may order their columns differently and have further ones.  White
    space around cells is kept, and empty cells, quoted or not, become NULL.
    A column that a file lacks is NULL there.  Large files are read by many
    tasks.  With ``multi_line``, quoted cells may span lines; then a single
    task reads each file, so large inputs should come as many files.
    """
    by_head: dict[str, list[str]] = {}
    for file, head in first_lines(spark, path).items():
        by_head.setdefault(head.removeprefix("\ufeff"), []).append(file)
    result = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))
    for head, files in sorted(by_head.items()):
        names = next(csv.reader([head]))
        places = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))])
        rows = (
            spark.read.schema(places)
            .options(header=True, multiLine=multi_line, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(files)
        )
        found = [F.nullif(F.col(f"_{names.index(c)}"), F.lit("")) if c in names else F.lit(None).cast("string") for c in columns]
        result = result.union(rows.select(*[f.alias(c) for f, c in zip(found, columns)]))
    return result


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Message records stored with the message-source layout (key, value, topic, ...)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_speed_models(spark: SparkSession, path: str) -> DataFrame:
    """Saved speed regressions: one row of fitted parameters per model."""
    return spark.read.parquet(path)


def read_category_index(spark: SparkSession, path: str) -> DataFrame:
    """Saved category dictionaries: (indexer_id, input_col, label, label_index)."""
    return spark.read.parquet(path)


def read_series_points(spark: SparkSession, path: str) -> DataFrame:
    """Points already stored in the time-series bucket."""
    return spark.read.parquet(path)
