"""Typing, labelling, completeness, quarantine and profiling of readings.

One typing rule serves the batch file and the message stream: the strict
trainer time pattern, exact id and class texts (an empty text is NULL), and
measures typed by :func:`roadpulse.functions.parse_number`.  A reading is
complete when every typed field is present (not NULL, not NaN); infinities
count as present.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import finite, is_present, parse_number, parse_reading_time
from roadpulse.schema import CONGESTION_THRESHOLD_KMH, MEASURES, READING_FIELDS, TYPED_COLUMNS


def congestion_flag(speed_kmh: Column, threshold: float = CONGESTION_THRESHOLD_KMH) -> Column:
    """1 when the typed speed is strictly below the threshold, else 0 (NULL and NaN give 0)."""
    return F.when(speed_kmh < F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def typed_fields() -> list[Column]:
    """Typed reading columns from the ten raw text columns."""
    return [
        parse_reading_time(F.col("timestamp")).alias("reading_time"),
        F.nullif(F.col("id"), F.lit("")).alias("vehicle_id"),
        F.nullif(F.col("type"), F.lit("")).alias("vehicle_type"),
        *[parse_number(F.col(m)).alias(m) for m in MEASURES],
    ]


def completeness() -> Column:
    """True when reading time, vehicle, class and all seven measures are present."""
    checks = [F.col("reading_time").isNotNull(), F.col("vehicle_id").isNotNull(), F.col("vehicle_type").isNotNull()]
    checks += [is_present(F.col(m)) for m in MEASURES]
    return reduce(lambda a, b: a & b, checks)


def observe_typing(typed: DataFrame, prefix: str) -> DataFrame:
    """Publish rows and complete rows of a typing pass as observed metrics.

    The metrics (named ``<prefix>_<id>``) reach query and streaming listeners.
    The observation also keeps later filters on typed columns (such as
    ``complete``) above the typing projection: without it the optimizer
    pushes such filters below the projection and types every field twice.
    """
    return typed.observe(
        f"{prefix}_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("complete").cast("int")).alias("complete"),
    )


def type_readings(raw: DataFrame, keep_raw: bool = False, observed: bool = True) -> DataFrame:
    """Type every field of raw readings, label congestion and flag completeness.

    One output row per input row.  With ``keep_raw`` the ten raw texts are
    kept beside the typed columns under a ``raw_`` prefix.  With ``observed``
    (for consumers of ``complete``) the pass is observed, see
    :func:`observe_typing`; consumers of a few typed columns should pass
    False, so that the fields they do not use are never typed.
    """
    extra = [F.col(f).alias(f"raw_{f}") for f in READING_FIELDS] if keep_raw else []
    typed = raw.select(*typed_fields(), *extra)
    typed = typed.select(
        *TYPED_COLUMNS[:-1],
        congestion_flag(F.col("speed_kmh")).alias("congested"),
        completeness().alias("complete"),
        *[f"raw_{f}" for f in READING_FIELDS if keep_raw],
    )
    return observe_typing(typed, "readings_typed") if observed else typed


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Complete typed readings, repeats kept, without the ``complete`` flag."""
    return typed.filter(F.col("complete")).select(*TYPED_COLUMNS)


def complete_readings(raw: DataFrame) -> DataFrame:
    """Raw readings typed and reduced to the complete ones (the training input)."""
    return drop_incomplete(type_readings(raw))


def cast_measures(raw: DataFrame) -> DataFrame:
    """The raw id with the seven measures typed as doubles (NULL for non-numbers)."""
    return raw.select(F.col("id"), *[parse_number(F.col(m)).alias(m) for m in MEASURES])


def label_congestion(raw: DataFrame) -> DataFrame:
    """Raw speed text, typed speed and the congestion label of each reading."""
    speed = parse_number(F.col("speed_kmh"))
    return raw.select(
        F.col("speed_kmh").alias("speed_text"),
        speed.alias("speed_kmh"),
    ).select("speed_text", "speed_kmh", congestion_flag(F.col("speed_kmh")).alias("congested"))


def reading_rejects(raw: DataFrame) -> DataFrame:
    """Raw readings that are not complete, with the names of the fields that failed.

    ``problems`` lists the raw field names whose typed value is NULL or NaN, in
    file order.  Together with :func:`drop_incomplete` this accounts for every
    raw row exactly once.
    """
    typed = type_readings(raw, keep_raw=True).filter(~F.col("complete"))
    return typed.select(*[F.col(f"raw_{f}").alias(f) for f in READING_FIELDS], problem_list().alias("problems"))


def problem_list() -> Column:
    """Raw field names whose typed value is NULL or NaN, in file order (over typed columns)."""
    typed_name = dict(zip(READING_FIELDS, ("reading_time", "vehicle_id", "vehicle_type", *MEASURES)))
    flags = []
    for raw_name in READING_FIELDS:
        value = F.col(typed_name[raw_name])
        bad = ~is_present(value) if raw_name in MEASURES else value.isNull()
        flags.append(F.when(bad, F.lit(raw_name)))
    return F.array_compact(F.array(*flags))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per raw field: rows, missing, unparseable, non-finite, padded and distinct texts.

    The ten columns are stacked into (column_name, text) pairs; counts of each
    distinct text are combined map-side, then summed per column, so exact
    distinct counts cost one shuffle of distinct texts rather than ten
    separate distinct aggregations.
    """
    typed_value = {
        "timestamp": parse_reading_time(F.col("text")),
        "id": F.col("text"),
        "type": F.col("text"),
    }
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("text")) for f in READING_FIELDS])
        ).alias("c")
    ).select("c.column_name", "c.text")
    per_text = stacked.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    is_measure = F.col("column_name").isin(*MEASURES)
    number = parse_number(F.col("text"))
    typed_null = (
        F.when(F.col("column_name") == "timestamp", typed_value["timestamp"].isNull())
        .when(is_measure, number.isNull())
        .otherwise(F.lit(False))
    )
    non_finite = is_measure & number.isNotNull() & finite(number).isNull()
    missing = F.col("text").isNull() | (F.col("text") == "")
    padded = F.col("text").rlike(r"^\s|\s$")
    n = F.col("n")
    report = per_text.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(missing, n).otherwise(0)).alias("missing"),
        F.sum(F.when(~missing & typed_null, n).otherwise(0)).alias("unparseable"),
        F.sum(F.when(non_finite, n).otherwise(0)).alias("non_finite"),
        F.sum(F.when(F.coalesce(padded, F.lit(False)), n).otherwise(0)).alias("padded"),
        F.count(F.col("text")).alias("distinct_values"),
    )
    return report.select(
        "column_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "missing", "unparseable", "non_finite", "padded")],
        F.col("distinct_values").cast("bigint"),
    )


DESCRIBED_COLUMNS = (*MEASURES, "congested")


def describe_readings(complete: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric column, one row per column.

    One global aggregate (partial per task, final on one task) computes all
    statistics; the single result row is then unpivoted.
    """
    stats = []
    for c in DESCRIBED_COLUMNS:
        v = F.col(c).cast("double")
        stats.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    row = complete.agg(F.array(*stats).alias("s"))
    return row.select(F.inline("s")).select(
        "column_name", F.col("count").cast("bigint"), "mean", "stddev", "min", "max"
    )


# --- DuckDB reference SQL ---------------------------------------------------------------
# The same typing written for DuckDB over a ``readings`` view; times come out
# as naive UTC timestamps.  Used by the tests to check the Spark plans.

_DUCK_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DUCK_NUMBER = (
    r"CASE WHEN regexp_full_match(" + _DUCK_TRIM + r", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity') "
    r"THEN TRY_CAST(" + _DUCK_TRIM + r" AS DOUBLE) END"
)
_DUCK_STRICT_TIME = (
    r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{{1,3}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})') "
    r"THEN make_timestamp(epoch_us(TRY_CAST(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8) || '.' "
    r"|| rpad(regexp_extract({c}, '\.([0-9]{{1,3}})', 1), 3, '0') "
    r"|| replace(regexp_extract({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1), 'Z', '+00:00') AS TIMESTAMPTZ))) END"
)


def duck_number(column: str) -> str:
    """DuckDB expression typing a text column as :func:`parse_number` does."""
    return _DUCK_NUMBER.format(c=column)


def duck_strict_time(column: str) -> str:
    """DuckDB expression parsing a text column as :func:`parse_reading_time` does (naive UTC)."""
    return _DUCK_STRICT_TIME.format(c=column)


def duck_typed(source: str, keep: str = "") -> str:
    """DuckDB SELECT typing the ten text columns of ``source`` (plus ``keep`` columns)."""
    measures = ",\n  ".join(f"{duck_number(m)} AS {m}" for m in MEASURES)
    present = " AND ".join(
        ["reading_time IS NOT NULL", "vehicle_id IS NOT NULL", "vehicle_type IS NOT NULL"]
        + [f"({m} IS NOT NULL AND NOT isnan({m}))" for m in MEASURES]
    )
    extra = f"{keep}, " if keep else ""
    return f"""SELECT *, CASE WHEN speed_kmh < 15 THEN 1 ELSE 0 END AS congested, ({present}) AS complete
FROM (SELECT {extra}{duck_strict_time('"timestamp"')} AS reading_time,
  NULLIF(id, '') AS vehicle_id,
  NULLIF("type", '') AS vehicle_type,
  {measures}
  FROM {source})"""


TYPED_READINGS_SQL = duck_typed("readings")
COMPLETE_READINGS_SQL = f"SELECT * EXCLUDE (complete) FROM ({TYPED_READINGS_SQL}) WHERE complete"

CAST_MEASURES_SQL = "SELECT id, " + ", ".join(f"{duck_number(m)} AS {m}" for m in MEASURES) + " FROM readings"

CONGESTION_LABEL_SQL = f"""SELECT speed_text, speed_kmh, CASE WHEN speed_kmh < 15 THEN 1 ELSE 0 END AS congested
FROM (SELECT speed_kmh AS speed_text, {duck_number('speed_kmh')} AS speed_kmh FROM readings)"""

DROP_INCOMPLETE_SQL = COMPLETE_READINGS_SQL

READINGS_REJECTS_SQL = f"""SELECT "timestamp", id, "type", latitude, longitude, speed_kmh, acceleration, distance, odometer, pos,
  list_filter([
    CASE WHEN t_reading_time IS NULL THEN 'timestamp' END,
    CASE WHEN t_vehicle_id IS NULL THEN 'id' END,
    CASE WHEN t_vehicle_type IS NULL THEN 'type' END,
    {", ".join(f"CASE WHEN t_{m} IS NULL OR isnan(t_{m}) THEN '{m}' END" for m in MEASURES)}
  ], lambda x: x IS NOT NULL) AS problems
FROM (SELECT r.*, {duck_strict_time('"timestamp"')} AS t_reading_time, NULLIF(id, '') AS t_vehicle_id,
        NULLIF("type", '') AS t_vehicle_type, {", ".join(f"{duck_number(m)} AS t_{m}" for m in MEASURES)}
      FROM readings r)
WHERE NOT (t_reading_time IS NOT NULL AND t_vehicle_id IS NOT NULL AND t_vehicle_type IS NOT NULL
  AND {" AND ".join(f"t_{m} IS NOT NULL AND NOT isnan(t_{m})" for m in MEASURES)})"""

DESCRIBE_READINGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max
FROM ({COMPLETE_READINGS_SQL})"""
    for c in DESCRIBED_COLUMNS
)

READING_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {f} IS NULL OR {f} = '') AS missing,
  count(*) FILTER (WHERE {f} IS NOT NULL AND {f} <> '' AND {typed} IS NULL) AS unparseable,
  count(*) FILTER (WHERE {nonfinite}) AS non_finite,
  count(*) FILTER (WHERE regexp_matches({f}, '^\\s|\\s$')) AS padded,
  count(DISTINCT {f}) AS distinct_values
FROM readings"""
    for f, typed, nonfinite in [
        ('"timestamp"', duck_strict_time('"timestamp"'), "false"),
        ("id", "id", "false"),
        ('"type"', '"type"', "false"),
        *[(m, duck_number(m), f"isinf({duck_number(m)}) OR isnan({duck_number(m)})") for m in MEASURES],
    ]
).replace("'\"timestamp\"' AS column_name", "'timestamp' AS column_name").replace(
    "'\"type\"' AS column_name", "'type' AS column_name"
)

READINGS_INGEST_SQL = TYPED_READINGS_SQL
