"""Scoring readings with saved speed regressions.

A saved model is one row of fitted parameters (feature list, weights,
intercept, per-feature divisors, dictionary and invalid-category rule).
It is read once on the driver; the prediction ``b + sum_j w_j * x_j / s_j``
is then a plain column expression, so scoring is a projection plus one
dictionary join per categorical feature, with no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import finite, format_batch_time, is_present, utc_date
from roadpulse.operators.dictionary import dictionary_size, lookup_index
from roadpulse.operators.prepare import COMPLETE_READINGS_SQL, TYPED_READINGS_SQL

# Categorical features and the dictionary input column and source text behind each.
CATEGORICAL_FEATURES = {
    "id_num": ("id", lambda: F.col("vehicle_id")),
    "type_num": ("type", lambda: F.col("vehicle_type")),
    "timestamp_num": ("timestamp", lambda: format_batch_time(F.col("reading_time"))),
}


@dataclass(frozen=True)
class SpeedModel:
    """Fitted parameters of one saved speed regression."""

    model_id: str
    feature_cols: tuple
    weights: tuple
    intercept: float
    scaler_std: tuple
    indexer_id: str
    handle_invalid: str

    @staticmethod
    def from_row(row) -> "SpeedModel":
        return SpeedModel(
            row["model_id"],
            tuple(row["feature_cols"]),
            tuple(float(w) for w in row["weights"]),
            float(row["intercept"]),
            tuple(float(s) for s in row["scaler_std"]),
            row["indexer_id"],
            row["handle_invalid"],
        )

    def prediction(self, features: dict[str, Column] | None = None) -> Column:
        """``b + sum_j w_j * x_j / s_j``; a term is 0 when its divisor is 0."""
        expr = F.lit(self.intercept)
        for name, w, s in zip(self.feature_cols, self.weights, self.scaler_std):
            x = F.col(name) if features is None else features[name]
            if s != 0:
                expr = expr + F.lit(w) * (x / F.lit(s))
        return expr


def load_speed_model(models: DataFrame, model_id: str) -> SpeedModel:
    """Read one model's parameters (a single small row) on the driver."""
    rows = models.filter(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one saved model named {model_id}, found {len(rows)}")
    return SpeedModel.from_row(rows[0])


def load_all_speed_models(models: DataFrame) -> list[SpeedModel]:
    """Parameters of every saved model (the table holds a handful of rows)."""
    return [SpeedModel.from_row(r) for r in models.orderBy("model_id").collect()]


def indexer_entries(category_index: DataFrame, indexer_id: str) -> DataFrame:
    """Dictionary rows of one indexer."""
    return category_index.filter(F.col("indexer_id") == indexer_id).select("input_col", "label", "label_index")


def with_model_features(
    typed: DataFrame,
    model: SpeedModel,
    category_index: DataFrame,
    handle_invalid: str | None = None,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Typed readings with the model's categorical features looked up and invalid rows dropped.

    Categorical features are joined from the model's dictionary under its
    invalid-category rule (or ``handle_invalid`` when given); rows with a
    NULL or NaN feature are then dropped.
    """
    rule = handle_invalid or model.handle_invalid
    entries = indexer_entries(category_index, model.indexer_id)
    sizes = sizes if sizes is not None else dictionary_sizes(model, category_index)
    out = typed
    for name in model.feature_cols:
        if name in CATEGORICAL_FEATURES:
            input_col, source = CATEGORICAL_FEATURES[name]
            out = lookup_index(out, entries, input_col, source(), name, rule, sizes[input_col])
    present = F.lit(True)
    for name in model.feature_cols:
        present = present & is_present(F.col(name).cast("double"))
    return out.filter(present)


def dictionary_sizes(model: SpeedModel, category_index: DataFrame) -> dict[str, int]:
    """Label counts of the dictionaries a model uses (one small aggregate)."""
    wanted = [CATEGORICAL_FEATURES[n][0] for n in model.feature_cols if n in CATEGORICAL_FEATURES]
    if not wanted:
        return {}
    rows = (
        indexer_entries(category_index, model.indexer_id)
        .filter(F.col("input_col").isin(*wanted))
        .groupBy("input_col")
        .count()
        .collect()
    )
    found = {r["input_col"]: r["count"] for r in rows}
    return {w: found.get(w, 0) for w in wanted}


class PreparedModel:
    """A saved model with its dictionary sizes read once, for repeated scoring (for example per micro-batch)."""

    def __init__(self, model: SpeedModel, category_index: DataFrame):
        self.model = model
        self.category_index = category_index
        self.sizes = dictionary_sizes(model, category_index)

    def score(self, typed_records: DataFrame) -> DataFrame:
        feats = with_model_features(typed_records, self.model, self.category_index, sizes=self.sizes)
        return feats.select(*RECORD_SCORE_COLUMNS, self.model.prediction().alias("prediction"))


def score_speed(typed: DataFrame, model: SpeedModel, category_index: DataFrame) -> DataFrame:
    """One predicted speed per usable reading: time, vehicle, class, speed and prediction."""
    feats = with_model_features(typed, model, category_index)
    return feats.select(
        "reading_time", "vehicle_id", "vehicle_type", "speed_kmh", model.prediction().alias("prediction")
    )


RECORD_SCORE_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "ingest_time",
    "reading_time",
    "vehicle_id",
    "vehicle_type",
    "latitude",
    "longitude",
    "speed_kmh",
    "acceleration",
    "distance",
    "odometer",
    "pos",
)


def score_records(typed_records: DataFrame, model: SpeedModel, category_index: DataFrame) -> DataFrame:
    """Score typed message records, keeping coordinates, record time and measures."""
    feats = with_model_features(typed_records, model, category_index)
    return feats.select(*RECORD_SCORE_COLUMNS, model.prediction().alias("prediction"))


def model_feature_lists(typed: DataFrame, model: SpeedModel, category_index: DataFrame) -> DataFrame:
    """Raw and scaled feature lists of each usable reading, exactly as scoring sees them."""
    feats = with_model_features(typed, model, category_index)
    raw = [F.col(c).cast("double") for c in model.feature_cols]
    scaled = [(x / F.lit(s)) if s != 0 else F.lit(0.0) for x, s in zip(raw, model.scaler_std)]
    return feats.select(
        "reading_time", "vehicle_id", "vehicle_type", F.array(*raw).alias("features"), F.array(*scaled).alias("scaled")
    )


def score_all_models(complete: DataFrame, models: list[SpeedModel], category_index: DataFrame) -> DataFrame:
    """Predictions of every model for every complete reading, in a single pass.

    Each indexer's dictionaries are joined once (rule ``keep``, so no row is
    lost); every model then contributes a (model_id, prediction) struct whose
    validity follows its own rule, with ``error`` acting as ``skip``.  The
    structs are exploded, so the readings are scanned once however many
    models there are.  Rows whose speed or prediction is not finite are left
    out.
    """
    out = complete
    lookups: dict[tuple[str, str], str] = {}
    for m in models:
        entries = indexer_entries(category_index, m.indexer_id)
        for name in m.feature_cols:
            if name in CATEGORICAL_FEATURES and (m.indexer_id, name) not in lookups:
                input_col, source = CATEGORICAL_FEATURES[name]
                col_name = f"_{len(lookups)}_{name}"
                size = dictionary_size(entries, input_col)
                out = lookup_index(out, entries, input_col, source(), col_name, "keep", size)
                out = out.withColumn(f"{col_name}_seen", F.col(col_name) < F.lit(size))
                lookups[(m.indexer_id, name)] = col_name
    structs = []
    for m in models:
        feats = {}
        valid = F.lit(True)
        for name in m.feature_cols:
            if name in CATEGORICAL_FEATURES:
                col_name = lookups[(m.indexer_id, name)]
                feats[name] = F.col(col_name)
                if m.handle_invalid != "keep":
                    valid = valid & F.col(f"{col_name}_seen")
            else:
                feats[name] = F.col(name).cast("double")
            valid = valid & is_present(feats[name])
        pred = F.when(valid, m.prediction(feats))
        structs.append(F.struct(F.lit(m.model_id).alias("model_id"), pred.alias("prediction")))
    scored = out.select(
        "reading_time", "vehicle_id", "vehicle_type", "speed_kmh", "congested", F.explode(F.array(*structs)).alias("m")
    ).select("m.model_id", "reading_time", "vehicle_id", "vehicle_type", "speed_kmh", "congested", "m.prediction")
    return scored.filter(finite(F.col("speed_kmh")).isNotNull() & finite(F.col("prediction")).isNotNull())


def model_evaluation(scored: DataFrame, models: DataFrame) -> DataFrame:
    """rows, rmse, mae and r2 per model (NULL metrics with no rows; r2 NULL when y is constant)."""
    y = F.col("speed_kmh")
    e = y - F.col("prediction")
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    stats = scored.groupBy("model_id").agg(
        n.alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
    )
    ids = models.select("model_id")
    return ids.join(stats, "model_id", "left").select(
        "model_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "rmse", "mae", "r2"
    )


def congestion_confusion(scored: DataFrame, models: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Per model: predicted (prediction < threshold) against actual congestion, as counts and accuracy."""
    pred = F.col("prediction") < F.lit(threshold)
    actual = F.col("speed_kmh") < F.lit(threshold)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    stats = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(pred & actual).alias("true_pos"),
        count_if(pred & ~actual).alias("false_pos"),
        count_if(~pred & actual).alias("false_neg"),
        count_if(~pred & ~actual).alias("true_neg"),
    )
    counts = ["true_pos", "false_pos", "false_neg", "true_neg"]
    return models.select("model_id").join(stats, "model_id", "left").select(
        "model_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.when(F.col("rows") > 0, (F.col("true_pos") + F.col("true_neg")) / F.col("rows")).alias("accuracy"),
    )


def residuals_by(scored: DataFrame, group: Column) -> DataFrame:
    """rows, bias (mean p - y), rmse and mae per model and group."""
    e = F.col("prediction") - F.col("speed_kmh")
    return scored.groupBy("model_id", group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e).alias("bias"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


# Times are counted from here when fitting trends, so that their products keep their precision.
TREND_ORIGIN_US = 1_700_000_000_000_000
DAY_US = 86_400_000_000


def drift_by_vehicle(scored: DataFrame) -> DataFrame:
    """Per model and vehicle: rows, bias (mean p - y), rmse, mae and the bias's least-squares slope per day.

    The slope is NULL when all of a vehicle's readings have the same time.
    """
    e = F.col("prediction") - F.col("speed_kmh")
    at = (F.unix_micros("reading_time") - F.lit(TREND_ORIGIN_US)).cast("double")
    return scored.groupBy("model_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e).alias("bias"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(F.min("reading_time") < F.max("reading_time"), F.regr_slope(e, at) * DAY_US).alias("bias_per_day"),
    )


def rescore_points(bucket: DataFrame, model: SpeedModel, category_index: DataFrame) -> DataFrame:
    """Every point with a new ``prediction``, the ``old_prediction`` and whether it was ``rescored``.

    Points that the model cannot score (a missing feature, an unseen category that it does not keep, a result that
    is not finite) keep their prediction.
    """
    entries = indexer_entries(category_index, model.indexer_id)
    sizes = dictionary_sizes(model, category_index)
    out, features, usable = bucket.withColumn("reading_time", F.col("time")), {}, F.lit(True)
    for name in model.feature_cols:
        if name in CATEGORICAL_FEATURES:
            input_col, source = CATEGORICAL_FEATURES[name]
            out = lookup_index(out, entries, input_col, source(), f"_{name}", "keep", sizes[input_col])
            features[name] = F.col(f"_{name}")
            if model.handle_invalid != "keep":
                usable = usable & (features[name] < F.lit(sizes[input_col]))
        else:
            features[name] = F.col(name).cast("double")
        usable = usable & is_present(features[name])
    new = out.withColumn("_new", finite(F.when(usable, model.prediction(features))))
    kept = [c for c in bucket.columns if c != "prediction"]
    return new.select(
        *kept,
        F.col("prediction").alias("old_prediction"),
        F.coalesce("_new", "prediction").alias("prediction"),
        F.col("_new").isNotNull().alias("rescored"),
    )


def daily_error(scored: DataFrame) -> DataFrame:
    """rows, rmse, mae and congested share per model and UTC day of reading time."""
    e = F.col("prediction") - F.col("speed_kmh")
    return scored.groupBy("model_id", utc_date(F.col("reading_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(F.col("speed_kmh") < 15, 1.0).otherwise(0.0)).alias("congested_share"),
    )


# --- DuckDB reference SQL (views named after the tables) ---------------------------------
# Per reading and model, every feature is looked up (dictionary index, or the
# count of labels under 'keep'), then the terms are summed; a model's
# 'error' rule acts as 'skip' here.


def duck_model_scores(typed_sql: str, model_filter: str = "true", keep: str = "") -> str:
    """DuckDB SELECT of (model_id, reading columns, prediction) for valid rows of ``typed_sql``."""
    extra = f", {keep}" if keep else ""
    measures = ("latitude", "longitude", "speed_kmh", "acceleration", "distance", "odometer", "pos")
    pick = " ".join(f"WHEN '{m}' THEN t.{m}" for m in measures)
    return f"""WITH t AS (SELECT row_number() OVER () AS rid, * FROM ({typed_sql})),
m AS (SELECT * FROM speed_models WHERE {model_filter}),
sz AS (SELECT indexer_id, input_col, count(*) AS n FROM category_index GROUP BY ALL),
f AS (
  SELECT t.rid, m.model_id, m.intercept, j, m.weights[j] AS w, m.scaler_std[j] AS s,
    CASE m.feature_cols[j] {pick}
      WHEN 'id_num' THEN CAST(coalesce(ii.label_index, CASE WHEN m.handle_invalid = 'keep' THEN si.n END) AS DOUBLE)
      WHEN 'type_num' THEN CAST(coalesce(ti.label_index, CASE WHEN m.handle_invalid = 'keep' THEN st.n END) AS DOUBLE)
    END AS x
  FROM t CROSS JOIN m CROSS JOIN LATERAL (SELECT unnest(range(1, len(m.feature_cols) + 1)) AS j) js
  LEFT JOIN category_index ii ON ii.indexer_id = m.indexer_id AND ii.input_col = 'id' AND ii.label = t.vehicle_id
  LEFT JOIN category_index ti ON ti.indexer_id = m.indexer_id AND ti.input_col = 'type' AND ti.label = t.vehicle_type
  LEFT JOIN sz si ON si.indexer_id = m.indexer_id AND si.input_col = 'id'
  LEFT JOIN sz st ON st.indexer_id = m.indexer_id AND st.input_col = 'type'),
p AS (
  SELECT rid, model_id, max(intercept) + sum(CASE WHEN s <> 0 THEN w * (x / s) ELSE 0 END) AS prediction,
    list(x ORDER BY j) AS features, list(CASE WHEN s <> 0 THEN x / s ELSE 0 END ORDER BY j) AS scaled
  FROM f GROUP BY rid, model_id HAVING bool_and(x IS NOT NULL AND NOT isnan(x)))
SELECT p.model_id, t.reading_time, t.vehicle_id, t.vehicle_type, t.speed_kmh, t.congested, p.prediction,
  p.features, p.scaled{extra}
FROM p JOIN t USING (rid)"""


_DEFAULT_MODEL = "model_id = 'spd-20240229-a'"
_ALL_COMPLETE = duck_model_scores(COMPLETE_READINGS_SQL)
_EVALUATED = f"SELECT * FROM ({_ALL_COMPLETE}) WHERE isfinite(speed_kmh) AND isfinite(prediction)"

BATCH_SPEED_SCORING_SQL = f"""SELECT reading_time, vehicle_id, vehicle_type, speed_kmh, prediction
FROM ({duck_model_scores(TYPED_READINGS_SQL, _DEFAULT_MODEL)})"""

MODEL_FEATURES_SQL = f"""SELECT reading_time, vehicle_id, vehicle_type, features, scaled
FROM ({duck_model_scores(TYPED_READINGS_SQL, _DEFAULT_MODEL)})"""

SPEED_MODEL_EVALUATION_SQL = f"""SELECT m.model_id, coalesce(e.rows, 0) AS rows, e.rmse, e.mae, e.r2
FROM speed_models m LEFT JOIN (
  SELECT model_id, count(*) AS rows, sqrt(avg((speed_kmh - prediction) ^ 2)) AS rmse,
    avg(abs(speed_kmh - prediction)) AS mae,
    CASE WHEN var_pop(speed_kmh) > 0 THEN 1 - sum((speed_kmh - prediction) ^ 2) / (var_pop(speed_kmh) * count(*)) END AS r2
  FROM ({_EVALUATED}) GROUP BY model_id) e USING (model_id)"""

CONGESTION_ACCURACY_OF_SPEED_MODEL_SQL = f"""SELECT m.model_id, coalesce(e.rows, 0) AS rows, coalesce(tp, 0) AS true_pos,
  coalesce(fp, 0) AS false_pos, coalesce(fn, 0) AS false_neg, coalesce(tn, 0) AS true_neg,
  CASE WHEN e.rows > 0 THEN (tp + tn) / e.rows END AS accuracy
FROM speed_models m LEFT JOIN (
  SELECT model_id, count(*) AS rows,
    count(*) FILTER (WHERE prediction < 15 AND speed_kmh < 15) AS tp,
    count(*) FILTER (WHERE prediction < 15 AND NOT speed_kmh < 15) AS fp,
    count(*) FILTER (WHERE NOT prediction < 15 AND speed_kmh < 15) AS fn,
    count(*) FILTER (WHERE NOT prediction < 15 AND NOT speed_kmh < 15) AS tn
  FROM ({_EVALUATED}) GROUP BY model_id) e USING (model_id)"""

SPEED_MODEL_RESIDUALS_BY_TYPE_SQL = f"""SELECT model_id, vehicle_type, count(*) AS rows, avg(prediction - speed_kmh) AS bias,
  sqrt(avg((speed_kmh - prediction) ^ 2)) AS rmse, avg(abs(speed_kmh - prediction)) AS mae
FROM ({_EVALUATED}) GROUP BY model_id, vehicle_type"""

DAILY_MODEL_ERROR_SQL = f"""SELECT model_id, CAST(reading_time AS DATE) AS day, count(*) AS rows,
  sqrt(avg((speed_kmh - prediction) ^ 2)) AS rmse, avg(abs(speed_kmh - prediction)) AS mae,
  avg(CASE WHEN speed_kmh < 15 THEN 1.0 ELSE 0.0 END) AS congested_share
FROM ({_EVALUATED}) GROUP BY 1, 2"""


MODEL_DRIFT_BY_VEHICLE_SQL = f"""SELECT model_id, vehicle_id, count(*) AS rows, avg(prediction - speed_kmh) AS bias,
  sqrt(avg((speed_kmh - prediction) ^ 2)) AS rmse, avg(abs(speed_kmh - prediction)) AS mae,
  CASE WHEN min(reading_time) < max(reading_time)
    THEN regr_slope(prediction - speed_kmh, CAST(epoch_us(reading_time) - {TREND_ORIGIN_US} AS DOUBLE)) * {DAY_US} END AS bias_per_day
FROM ({_EVALUATED}) GROUP BY model_id, vehicle_id"""

BUCKET_RESCORING_SQL = f"""WITH p AS (SELECT *, row_number() OVER () AS point FROM series_points),
s AS ({duck_model_scores("SELECT *, time AS reading_time, speed_kmh < 15 AS congested FROM p", _DEFAULT_MODEL, keep="t.point")})
SELECT p.measurement, p.vehicle_id, p.vehicle_type, make_timestamp(epoch_us(p.time)) AS time, p.prediction AS old_prediction,
  CASE WHEN isfinite(s.prediction) THEN s.prediction ELSE p.prediction END AS prediction,
  coalesce(isfinite(s.prediction), false) AS rescored
FROM p LEFT JOIN s USING (point)"""


def scoring_drop_report(typed: DataFrame, models: list[SpeedModel], category_index: DataFrame) -> DataFrame:
    """Per saved model: readings, readings it would score, and readings dropped by cause.

    ``dropped_category``: a NULL or unseen vehicle or class text under the
    model's ``skip`` or ``error`` rule (``error`` would stop a scoring job);
    ``dropped_value``: any other feature NULL or NaN.  A reading failing both
    counts as a category drop.  One pass over the readings serves every
    model: each indexer's dictionaries are joined once and every model
    contributes one small struct per reading, summed map-side.
    """
    out = typed
    lookups: dict[tuple[str, str], str] = {}
    for m in models:
        entries = indexer_entries(category_index, m.indexer_id)
        sizes = dictionary_sizes(m, category_index)
        for name in m.feature_cols:
            if name in CATEGORICAL_FEATURES and (m.indexer_id, name) not in lookups:
                input_col, source = CATEGORICAL_FEATURES[name]
                col_name = f"_{len(lookups)}_{name}"
                out = lookup_index(out, entries, input_col, source(), col_name, "keep", sizes[input_col])
                out = out.withColumn(f"{col_name}_seen", F.col(col_name) < F.lit(sizes[input_col]))
                lookups[(m.indexer_id, name)] = col_name
    structs = []
    for m in models:
        category_ok = F.lit(True)
        value_ok = F.lit(True)
        for name in m.feature_cols:
            if name in CATEGORICAL_FEATURES:
                if m.handle_invalid != "keep":
                    category_ok = category_ok & F.col(f"{lookups[(m.indexer_id, name)]}_seen")
            else:
                value_ok = value_ok & is_present(F.col(name).cast("double"))
        structs.append(
            F.struct(
                F.lit(m.model_id).alias("model_id"),
                F.when(~category_ok, 1).otherwise(0).alias("cat"),
                F.when(category_ok & ~value_ok, 1).otherwise(0).alias("val"),
            )
        )
    per_model = out.select(F.explode(F.array(*structs)).alias("m")).groupBy("m.model_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("m.cat").cast("bigint").alias("dropped_category"),
        F.sum("m.val").cast("bigint").alias("dropped_value"),
    )
    return per_model.select(
        "model_id",
        "readings",
        (F.col("readings") - F.col("dropped_category") - F.col("dropped_value")).alias("scored"),
        "dropped_category",
        "dropped_value",
    )

_MEASURE_PICK = " ".join(
    f"WHEN '{m}' THEN t.{m}" for m in ("latitude", "longitude", "speed_kmh", "acceleration", "distance", "odometer", "pos")
)

SCORING_DROP_REPORT_SQL = f"""WITH t AS (SELECT row_number() OVER () AS rid, * FROM ({TYPED_READINGS_SQL})),
f AS (
  SELECT t.rid, m.model_id, m.handle_invalid, m.feature_cols[j] AS name,
    CASE m.feature_cols[j] WHEN 'id_num' THEN ii.label_index IS NOT NULL WHEN 'type_num' THEN ti.label_index IS NOT NULL END AS seen,
    CASE m.feature_cols[j] {_MEASURE_PICK} END AS x
  FROM t CROSS JOIN speed_models m CROSS JOIN LATERAL (SELECT unnest(range(1, len(m.feature_cols) + 1)) AS j) js
  LEFT JOIN category_index ii ON ii.indexer_id = m.indexer_id AND ii.input_col = 'id' AND ii.label = t.vehicle_id
  LEFT JOIN category_index ti ON ti.indexer_id = m.indexer_id AND ti.input_col = 'type' AND ti.label = t.vehicle_type),
r AS (
  SELECT rid, model_id,
    bool_and(name NOT IN ('id_num', 'type_num') OR handle_invalid = 'keep' OR seen) AS category_ok,
    bool_and(name IN ('id_num', 'type_num') OR (x IS NOT NULL AND NOT isnan(x))) AS value_ok
  FROM f GROUP BY rid, model_id)
SELECT model_id, count(*) AS readings, count(*) FILTER (WHERE category_ok AND value_ok) AS scored,
  count(*) FILTER (WHERE NOT category_ok) AS dropped_category,
  count(*) FILTER (WHERE category_ok AND NOT value_ok) AS dropped_value
FROM r GROUP BY model_id"""
