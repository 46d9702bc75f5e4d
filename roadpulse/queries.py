"""Named jobs over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``readings``, ``messages``, ``series_points``, ``speed_models``,
``category_index``) and returns a DataFrame.  Jobs that write tables or keep
checkpoints put them in a new folder below the session's checkpoint
directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import format_batch_time, format_stream_time, parse_reading_time, parse_reading_time_lenient
from roadpulse.operators import aggregates, confidence, forecast, hourly, jams, messages, prepare, sampling, scoring, sequences, travel
from roadpulse.operators.dictionary import fit_dictionaries, indexer_entries_for, lookup_index, unseen_labels
from roadpulse.operators.features import (
    DEFAULT_FEATURES,
    assemble_features,
    fit_minmax,
    fit_std_scaler,
    minmax_table,
    scaler_table,
)
from roadpulse.schema import POINT_FIELDS, POINT_KEY, TYPED_COLUMNS
from roadpulse.plans import classifier, growing, jobs, online, training, tuning
from roadpulse.session import new_work_dir, table_path, tune_session
from roadpulse.sources import read_category_index, read_messages, read_raw_readings, read_series_points, read_speed_models
from roadpulse.streaming import jobs as sjobs

DEFAULT_INDEXER = "idx-20240228"
DEFAULT_MODEL = "spd-20240229-a"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return read_raw_readings(spark, table_path(data_dir, "readings"))


def _typed(spark: SparkSession, data_dir: str, observed: bool = True) -> DataFrame:
    return prepare.type_readings(_raw(spark, data_dir), observed=observed)


def _typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings for jobs that use a few columns: unused fields are pruned, never typed."""
    return _typed(spark, data_dir, observed=False)


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.drop_incomplete(_typed(spark, data_dir))


# --- typing and cleaning -------------------------------------------------------------


def readings_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading typed, labelled and flagged complete or not."""
    return _typed(spark, data_dir)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw id with the seven measures typed as doubles."""
    return prepare.cast_measures(_raw(spark, data_dir))


def congestion_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed text, typed speed and congestion label of every reading."""
    return prepare.label_congestion(_raw(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete typed readings."""
    return _complete(spark, data_dir)


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading time text and its instant under the strict trainer pattern."""
    return _raw(spark, data_dir).select(
        F.col("timestamp").alias("raw"), parse_reading_time(F.col("timestamp")).alias("reading_time")
    )


def parse_time_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading time text and its instant under the lenient pattern."""
    return _raw(spark, data_dir).select(
        F.col("timestamp").alias("raw"), parse_reading_time_lenient(F.col("timestamp")).alias("reading_time")
    )


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times with their whole-second batch and stream texts (UTC)."""
    parsed = parse_time(spark, data_dir)
    return parsed.select(
        "raw",
        "reading_time",
        format_batch_time(F.col("reading_time")).alias("batch_text"),
        format_stream_time(F.col("reading_time")).alias("stream_text"),
    )


def readings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete raw readings with the fields that failed."""
    return prepare.reading_rejects(_raw(spark, data_dir))


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unparseable, non-finite, padded and distinct texts per raw field."""
    return prepare.quality_report(_raw(spark, data_dir))


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of the numeric fields of complete readings."""
    return prepare.describe_readings(_complete(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings split 80/20 with seed 42."""
    return sampling.train_test_split(_complete(spark, data_dir), 0.8, 42)


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of complete readings (seed 42)."""
    return sampling.sample_rows(_complete(spark, data_dir), 0.01, 42)


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 complete readings in a stable order."""
    return sampling.preview(_complete(spark, data_dir), list(TYPED_COLUMNS[:-1]), 20)


# --- fleet summaries -----------------------------------------------------------------


def congestion_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congested share and mean speed per vehicle class."""
    return aggregates.congestion_rate_by_type(_complete(spark, data_dir))


def congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congested share and mean speed per UTC hour of the day."""
    return aggregates.congestion_by_hour(_complete(spark, data_dir))


def congestion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and congested readings per two-second window."""
    return aggregates.congestion_windows(_complete(spark, data_dir), 2)


def vehicle_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle reading count, speed statistics, congestion share and time span."""
    return aggregates.vehicle_speed_profile(_complete(spark, data_dir))


def vehicle_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest reading."""
    return aggregates.vehicle_latest_position(_complete(spark, data_dir))


def vehicle_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles reported with more than one class text."""
    return aggregates.vehicle_type_conflicts(_typed_columns(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with copies."""
    return aggregates.duplicate_readings(_raw(spark, data_dir))


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle activity sessions split by silences over 30 minutes."""
    return sequences.vehicle_sessions(_complete(spark, data_dir), 1800)


def speed_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and congestion share per 0.01-degree cell and UTC hour."""
    return aggregates.speed_grid_cells(_complete(spark, data_dir), 0.01)


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance per vehicle and UTC day, from distances and the odometer."""
    return aggregates.vehicle_daily_distance(_complete(spark, data_dir))


def odometer_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose odometer runs backwards."""
    return sequences.odometer_regressions(_complete(spark, data_dir))


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected stretches of map cells and hours in which most readings are congested."""
    return jams.traffic_jams(_complete(spark, data_dir))


def congestion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next day's congestion for every map cell and hour, and what would have been forecast for past days."""
    return forecast.congestion_forecast(_complete(spark, data_dir))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between map cells with their usual duration: where traffic comes from and goes to."""
    return travel.trip_flows(_complete(spark, data_dir))


def vehicle_convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vehicles that are in the same place at the same time, again and again and in more than one place."""
    return travel.vehicle_convoys(_complete(spark, data_dir))


# --- sketches ------------------------------------------------------------------------


def rolling_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and top speeds per class over the last 24 hours, hour by hour, from stored hourly sketches."""
    sketches = _written(spark, hourly.hourly_sketches(_complete(spark, data_dir)), "hourly-speeds")
    return hourly.rolling_quantiles(sketches)


# --- dictionaries and features -------------------------------------------------------


def index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked dictionaries for vehicle, time text and class."""
    return fit_dictionaries(_complete(spark, data_dir))


def _entries(spark: SparkSession, data_dir: str, indexer_id: str) -> DataFrame:
    return indexer_entries_for(read_category_index(spark, table_path(data_dir, "category_index")), indexer_id)


def index_apply(spark: SparkSession, data_dir: str, indexer_id: str = DEFAULT_INDEXER, handle_invalid: str = "keep") -> DataFrame:
    """Vehicle and class replaced by their indexes in a saved dictionary."""
    entries = _entries(spark, data_dir, indexer_id)
    out = lookup_index(_typed_columns(spark, data_dir), entries, "id", F.col("vehicle_id"), "id_num", handle_invalid)
    out = lookup_index(out, entries, "type", F.col("vehicle_type"), "type_num", handle_invalid)
    return out.select("reading_time", "vehicle_id", "vehicle_type", "id_num", "type_num")


def index_update(spark: SparkSession, data_dir: str, indexer_id: str = DEFAULT_INDEXER) -> DataFrame:
    """A saved dictionary extended by the vehicles and classes of later readings; indexes given before never change."""
    known = _entries(spark, data_dir, indexer_id).where(F.col("input_col").isin("id", "type"))
    dictionary = growing.GrowingDictionary(new_work_dir(spark, "dictionary"), known)
    dictionary.update(_complete(spark, data_dir), load=0)
    return dictionary.entries(spark)


def assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered feature lists of readings whose default features are present."""
    return assemble_features(_typed_columns(spark, data_dir), DEFAULT_FEATURES)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each default feature."""
    return scaler_table(assemble(spark, data_dir), DEFAULT_FEATURES)


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features divided by their fitted standard deviations."""
    assembled = assemble(spark, data_dir)
    return fit_std_scaler(assembled, DEFAULT_FEATURES).transform(assembled)


def minmax_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each default feature."""
    return minmax_table(assemble(spark, data_dir), DEFAULT_FEATURES)


def minmax_scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rescaled into [0, 1] by the fitted minima and maxima."""
    assembled = assemble(spark, data_dir)
    return fit_minmax(assembled, DEFAULT_FEATURES).transform(assembled)


def unseen_categories(spark: SparkSession, data_dir: str, indexer_id: str = DEFAULT_INDEXER) -> DataFrame:
    """Vehicle and class texts of readings and messages that a saved dictionary lacks."""
    stream_typed = messages.ingest_messages(_records(spark, data_dir), observed=False)
    return unseen_labels(_typed_columns(spark, data_dir), stream_typed, _entries(spark, data_dir, indexer_id))


# --- messages ------------------------------------------------------------------------


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return read_messages(spark, table_path(data_dir, "messages"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bytes decoded into the ten reading texts."""
    return messages.parse_messages(_records(spark, data_dir))


def messages_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded and typed (the batch form of the ingest stream)."""
    return messages.ingest_messages(_records(spark, data_dir))


def messages_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be scored, with the reason and raw text."""
    return messages.message_rejects(_records(spark, data_dir))


def messages_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First record of each distinct reading, with copies."""
    return messages.dedup_messages(_records(spark, data_dir))


def replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: records, distinct readings, repeats and the longest repeat delay."""
    return messages.replay_report(_records(spark, data_dir))


def ingest_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per delivery-delay bucket."""
    return messages.ingest_lag_histogram(messages.ingest_messages(_records(spark, data_dir)))


# --- saved speed models ----------------------------------------------------------------


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_speed_models(spark, table_path(data_dir, "speed_models"))


def _category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_category_index(spark, table_path(data_dir, "category_index"))


def batch_speed_scoring(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Store the predicted speed of every usable reading under a saved model, and how many were dropped; returns the predictions."""
    out = new_work_dir(spark, "speed-scores")
    model = scoring.load_speed_model(_models(spark, data_dir), model_id)
    jobs.score_to_table(_typed_columns(spark, data_dir), model, _category_index(spark, data_dir), out)
    return spark.read.parquet(f"{out}/scores")


def scoring_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model: readings, readings scored and readings dropped by cause."""
    models = scoring.load_all_speed_models(_models(spark, data_dir))
    return scoring.scoring_drop_report(_typed_columns(spark, data_dir), models, _category_index(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Raw and scaled feature lists of each usable reading under a saved model."""
    model = scoring.load_speed_model(_models(spark, data_dir), model_id)
    return scoring.model_feature_lists(_typed_columns(spark, data_dir), model, _category_index(spark, data_dir))


def _all_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    models = scoring.load_all_speed_models(_models(spark, data_dir))
    return scoring.score_all_models(_complete(spark, data_dir), models, _category_index(spark, data_dir))


def speed_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows, rmse, mae and r2 of every saved model on complete readings."""
    return scoring.model_evaluation(_all_model_scores(spark, data_dir), _models(spark, data_dir))


def speed_model_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """rmse and mae of every saved model with 95% intervals, to tell real differences from chance."""
    ids = [m.model_id for m in scoring.load_all_speed_models(_models(spark, data_dir))]
    return confidence.error_confidence(_all_model_scores(spark, data_dir), ids)


def congestion_accuracy_of_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved model judged as a congestion detector (prediction below 15 km/h)."""
    scored = _all_model_scores(spark, data_dir)
    return scoring.congestion_confusion(scored, _models(spark, data_dir))


def speed_model_residuals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias, rmse and mae of each saved model per vehicle class."""
    return scoring.residuals_by(_all_model_scores(spark, data_dir), F.col("vehicle_type").alias("vehicle_type"))


def daily_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """rmse, mae and congested share of each saved model per UTC day."""
    return scoring.daily_error(_all_model_scores(spark, data_dir))


def model_drift_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and bias of each saved model per vehicle, and how fast the bias moves."""
    return scoring.drift_by_vehicle(_all_model_scores(spark, data_dir))


# --- points ------------------------------------------------------------------------------


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a new folder and read back."""
    out = new_work_dir(spark, name)
    table.write.parquet(out)
    return spark.read.parquet(out)


def _scored_records(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    model = scoring.load_speed_model(_models(spark, data_dir), model_id)
    prepared = scoring.PreparedModel(model, _category_index(spark, data_dir))
    return prepared.score(messages.ingest_messages(_records(spark, data_dir)))


def bucket_rescoring(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Write the bucket with the predictions of a saved model; returns old and new predictions."""
    model = scoring.load_speed_model(_models(spark, data_dir), model_id)
    bucket = read_series_points(spark, table_path(data_dir, "series_points"))
    rescored = _written(spark, scoring.rescore_points(bucket, model, _category_index(spark, data_dir)), "rescored-bucket")
    return rescored.select("measurement", "vehicle_id", "vehicle_type", "time", "old_prediction", "prediction", "rescored")


# --- training ------------------------------------------------------------------------------


def train_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the speed regression; metrics for both splits."""
    artefacts = new_work_dir(spark, "speed-model")
    return training.train_speed_model(_raw(spark, data_dir), artefacts).metrics


def speed_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept of the speed regression fitted on all complete readings."""
    artefacts = new_work_dir(spark, "speed-model-fit")
    fit = training.train_speed_model(_raw(spark, data_dir), artefacts, split=False)
    row = fit.model_row.first()
    rows = [(j, name, float(w)) for j, (name, w) in enumerate(zip(row["feature_cols"], row["weights"]))]
    rows.append((-1, "intercept", float(row["intercept"])))
    return spark.createDataFrame(rows, "position int, feature_name string, weight double")


def speed_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of nine penalty settings on days left out of the fit; the best setting's model is saved."""
    return tuning.tune_speed_model(_raw(spark, data_dir), new_work_dir(spark, "tuned-speed-model")).errors


def online_speed_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The speed model refitted after each day of readings, from stored daily statistics; every day's model is saved."""
    out = new_work_dir(spark, "online-speed-model")
    row = _models(spark, data_dir).where(F.col("model_id") == model_id).first()
    model = scoring.load_speed_model(_models(spark, data_dir), model_id)
    settings = training.RegressionSettings(row["reg_param"], row["elastic_net_param"], row["max_iter"])
    store = online.DailyStatistics(out)
    store.add(_complete(spark, data_dir), model, _category_index(spark, data_dir), load=0)
    fits = online.fit_each_day(spark, store, settings)
    online.save_daily_models(spark, fits, model, settings, f"{out}/speed_models")
    return online.daily_fit_table(spark, fits)


def train_congestion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the multinomial congestion classifier; accuracy on both splits."""
    artefacts = new_work_dir(spark, "congestion-model")
    return classifier.train_congestion_classifier(_raw(spark, data_dir), artefacts).metrics


def congestion_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priors and weights of multinomial naive Bayes on unit-scaled readings."""
    rows, params = classifier.fit_congestion_model(_raw(spark, data_dir), new_work_dir(spark, "congestion-nb"))
    return classifier.congestion_model_table(spark, params)


def congestion_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion probability and class of each unit-scaled reading."""
    rows, params = classifier.fit_congestion_model(_raw(spark, data_dir))
    return classifier.predict_congestion(rows, params)


def congestion_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save Gaussian naive Bayes; accuracy on both splits."""
    artefacts = new_work_dir(spark, "congestion-gaussian")
    return classifier.train_gaussian_classifier(_raw(spark, data_dir), artefacts).metrics


# --- write jobs ------------------------------------------------------------------------------


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings file into a typed table and a quarantine table; returns the typed table."""
    report = jobs.ingest_readings(_raw(spark, data_dir), new_work_dir(spark, "readings-ingest"))
    return jobs.read_typed(spark, report.table)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as JSON messages (to a folder standing in for the topic); returns them."""
    out = new_work_dir(spark, "published")
    jobs.publish_messages(jobs.build_messages(_raw(spark, data_dir)), folder=out)
    return spark.read.parquet(out)


# --- streaming jobs ---------------------------------------------------------------------------
