"""Column names and schemas shared by the batch and streaming paths."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten raw reading fields, in the order the feeder and the file use.
READING_FIELDS = (
    "timestamp",
    "id",
    "type",
    "latitude",
    "longitude",
    "speed_kmh",
    "acceleration",
    "distance",
    "odometer",
    "pos",
)

# The seven numeric measures of a reading.
MEASURES = (
    "latitude",
    "longitude",
    "speed_kmh",
    "acceleration",
    "distance",
    "odometer",
    "pos",
)

# Typed reading columns, in output order.
TYPED_COLUMNS = ("reading_time", "vehicle_id", "vehicle_type", *MEASURES, "congested")

# A reading is congested when its speed is strictly below this (km/h).
CONGESTION_THRESHOLD_KMH = 15.0

# Default topic of the readings stream and measurement of the points.
DEFAULT_TOPIC = "vehicle_readings"

RAW_READING_SCHEMA = StructType([StructField(f, StringType(), True) for f in READING_FIELDS])

# Records as a message source delivers them (the Kafka source layout).
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# Fields of the JSON message payload: the ten texts plus the send time.
PAYLOAD_SCHEMA = StructType(
    [StructField(f, StringType(), True) for f in READING_FIELDS] + [StructField("ts", StringType(), True)]
)

# Point fields, in line-protocol order.
POINT_FIELDS = (*MEASURES, "prediction")
POINT_KEY = ("measurement", "vehicle_id", "vehicle_type", "time")
