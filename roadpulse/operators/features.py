"""Feature lists and scalers.

Features are ``array<double>`` columns so they stay readable in tables and
comparable across engines; Spark ML stages receive them through
``array_to_vector``.  Fitting a scaler is one global aggregate (partial per
task); the fitted numbers are a handful of doubles and are applied as
literal column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import is_present
from roadpulse.operators.prepare import TYPED_READINGS_SQL as _TYPED

DEFAULT_FEATURES = ("latitude", "longitude", "acceleration", "distance", "pos")
TARGET = "speed_kmh"


def check_features(columns, target: str = TARGET) -> list[str]:
    """The feature list, refusing the regression target as a feature."""
    cols = list(columns)
    if target in cols:
        raise ValueError(f"{target} is the regression target and cannot be a feature")
    if not cols:
        raise ValueError("at least one feature column is required")
    return cols


def assemble_features(typed: DataFrame, columns=DEFAULT_FEATURES, keep=("reading_time", "vehicle_id", "vehicle_type")) -> DataFrame:
    """Rows whose chosen columns are all present, with ``features`` in parameter order."""
    cols = check_features(columns)
    present = F.lit(True)
    for c in cols:
        present = present & is_present(F.col(c).cast("double"))
    return typed.filter(present).select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


@dataclass(frozen=True)
class StdScaler:
    """Per-feature divisors for scaling without centring (0 maps to 0)."""

    names: tuple
    stddev: tuple

    def transform(self, df: DataFrame, input_col: str = "features", output_col: str = "scaled") -> DataFrame:
        x = F.col(input_col)
        elems = [
            (x[j] / F.lit(s)) if s != 0 else F.lit(0.0) for j, s in enumerate(self.stddev)
        ]
        return df.withColumn(output_col, F.array(*elems))

    def to_frame(self, spark) -> DataFrame:
        rows = [(j, n, float(s)) for j, (n, s) in enumerate(zip(self.names, self.stddev))]
        return spark.createDataFrame(rows, "position int, feature_name string, stddev double")


def fit_std_scaler(assembled: DataFrame, names, input_col: str = "features") -> StdScaler:
    """Sample standard deviation of each feature (0 with fewer than two rows; NaN with infinities)."""
    names = tuple(names)
    x = F.col(input_col)
    row = assembled.agg(
        F.count(F.lit(1)).alias("n"), *[F.stddev_samp(x[j]).alias(f"s{j}") for j in range(len(names))]
    ).first()
    if row["n"] < 2:
        return StdScaler(names, tuple(0.0 for _ in names))
    return StdScaler(names, tuple(float(row[f"s{j}"]) for j in range(len(names))))


def scaler_table(assembled: DataFrame, names, input_col: str = "features") -> DataFrame:
    """The fitted divisors as rows (position, feature_name, stddev), computed without a collect."""
    x = F.col(input_col)
    n = F.count(F.lit(1))
    structs = [
        F.struct(
            F.lit(j).alias("position"),
            F.lit(name).alias("feature_name"),
            F.when(n < 2, F.lit(0.0)).otherwise(F.stddev_samp(x[j])).alias("stddev"),
        )
        for j, name in enumerate(names)
    ]
    return assembled.agg(F.array(*structs).alias("s")).select(F.inline("s"))


@dataclass(frozen=True)
class MinMaxScaler:
    """Per-feature minima and maxima for rescaling into [0, 1]."""

    names: tuple
    minimum: tuple
    maximum: tuple

    def transform(self, df: DataFrame, input_col: str = "features", output_col: str = "scaled") -> DataFrame:
        x = F.col(input_col)
        elems = []
        for j, (lo, hi) in enumerate(zip(self.minimum, self.maximum)):
            if lo is None or hi is None:
                elems.append(F.lit(None).cast("double"))
            elif lo == hi:
                elems.append(F.lit(0.5))
            else:
                v = (x[j] - F.lit(lo)) / (F.lit(hi) - F.lit(lo))
                # Clip into [0, 1]; NaN stays NaN (least/greatest would turn it into a bound).
                elems.append(F.when(F.isnan(v), v).otherwise(F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0))))
        return df.withColumn(output_col, F.array(*elems))


def fit_minmax(assembled: DataFrame, names, input_col: str = "features") -> MinMaxScaler:
    """Minimum and maximum of each feature (NULL when there are no rows)."""
    names = tuple(names)
    x = F.col(input_col)
    aggs = []
    for j in range(len(names)):
        aggs += [F.min(x[j]).alias(f"lo{j}"), F.max(x[j]).alias(f"hi{j}")]
    row = assembled.agg(*aggs).first()
    return MinMaxScaler(
        names,
        tuple(row[f"lo{j}"] for j in range(len(names))),
        tuple(row[f"hi{j}"] for j in range(len(names))),
    )


def minmax_table(assembled: DataFrame, names, input_col: str = "features") -> DataFrame:
    """Fitted minima and maxima as rows (position, feature_name, min, max)."""
    x = F.col(input_col)
    structs = [
        F.struct(
            F.lit(j).alias("position"),
            F.lit(name).alias("feature_name"),
            F.min(x[j]).alias("min"),
            F.max(x[j]).alias("max"),
        )
        for j, name in enumerate(names)
    ]
    return assembled.agg(F.array(*structs).alias("s")).select(F.inline("s"))


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

_ASSEMBLED = f"""SELECT reading_time, vehicle_id, vehicle_type, [latitude, longitude, acceleration, distance, pos] AS features
FROM ({_TYPED}) WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in DEFAULT_FEATURES)}"""

ASSEMBLE_FEATURES_SQL = _ASSEMBLED

SCALER_FIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT {j} AS position, '{c}' AS feature_name,
  CASE WHEN count(*) < 2 THEN 0.0 ELSE stddev_samp(features[{j + 1}]) END AS stddev FROM ({_ASSEMBLED})"""
    for j, c in enumerate(DEFAULT_FEATURES)
)

MINMAX_SCALER_FIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT {j} AS position, '{c}' AS feature_name, min(features[{j + 1}]) AS min, max(features[{j + 1}]) AS max
FROM ({_ASSEMBLED})"""
    for j, c in enumerate(DEFAULT_FEATURES)
)

SCALER_APPLY_SQL = f"""WITH a AS ({_ASSEMBLED}), s AS ({SCALER_FIT_SQL})
SELECT reading_time, vehicle_id, vehicle_type, features,
  list_transform(range(1, 6), lambda j: CASE WHEN sd[j] <> 0 THEN features[j] / sd[j] ELSE 0.0 END) AS scaled
FROM a, (SELECT list(stddev ORDER BY position) AS sd FROM s)"""

MINMAX_SCALER_APPLY_SQL = f"""WITH a AS ({_ASSEMBLED}), s AS ({MINMAX_SCALER_FIT_SQL})
SELECT reading_time, vehicle_id, vehicle_type, features,
  list_transform(range(1, 6), lambda j: CASE WHEN lo[j] = hi[j] THEN 0.5
    WHEN isnan((features[j] - lo[j]) / (hi[j] - lo[j])) THEN (features[j] - lo[j]) / (hi[j] - lo[j])
    ELSE least(greatest((features[j] - lo[j]) / (hi[j] - lo[j]), 0.0), 1.0) END) AS scaled
FROM a, (SELECT list(min ORDER BY position) AS lo, list(max ORDER BY position) AS hi FROM s)"""
