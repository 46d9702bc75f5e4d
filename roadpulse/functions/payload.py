"""Decoding and encoding of the JSON message payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from roadpulse.schema import READING_FIELDS

_WHOLE_NUMBER = r"^[0-9]+$"


def _objects(text: Column) -> Column:
    """An array of one struct: whether ``text`` is one JSON object and nothing else, and its fields as texts.

    Inside brackets the text must be an array with exactly one object, which
    rules out trailing text and further objects that a JSON reader would ignore.
    """
    wrapped = F.concat(F.lit("["), F.coalesce(text, F.lit("")), F.lit("]"))
    schema = ArrayType(StructType([StructField(k, StringType()) for k in (*READING_FIELDS, "ts")]))
    items = F.from_json(wrapped, schema, {"allowSingleQuotes": "false"})

    def single(found: Column) -> Column:
        fields = F.when(F.size(found) == 1, F.get(found, F.lit(0)))
        return F.struct(fields.isNotNull().alias("is_object"), fields.alias("_fields"))

    # The lambda names the parsed array, so that it is parsed once.
    return F.transform(F.array(items), single)


def decode_messages(records: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Decode message records into the ten reading texts, keeping record coordinates.

    Output: ``topic, partition, offset, ingest_time, is_object``, the ten texts
    and ``send_ts``.  ``is_object`` is true only for non-empty UTF-8 text that
    is a JSON object.  A JSON string field is decoded with escapes resolved; a
    JSON number becomes its decimal text; a missing key, ``null`` or ``""`` is
    NULL.  All texts are NULL when the value is not an object.  ``carry`` adds
    named columns computed from the record.

    The fields come from a generator: its outputs are plain columns, so
    filters and projections downstream never copy the JSON parse into their
    own expressions.
    """
    text = F.col("value").cast("string")
    carry = carry or {}
    parsed = records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ingest_time"),
        *[c.alias(n) for n, c in carry.items()],
        F.inline(_objects(text)),
    )
    fields = [F.nullif(F.col("_fields")[f], F.lit("")).alias(f) for f in READING_FIELDS]
    ts = F.col("_fields")["ts"]
    send_ts = F.when(ts.rlike(_WHOLE_NUMBER), ts.try_cast("bigint")).alias("send_ts")
    return parsed.select("topic", "partition", "offset", "ingest_time", "is_object", *fields, send_ts, *carry)


def encode_reading_json(send_seconds: Column) -> Column:
    """JSON object of the ten raw texts (NULL written as ``""``) followed by ``ts``.

    Keys appear in the file's order; ``ts`` is a JSON number.
    """
    fields = [F.coalesce(F.col(f), F.lit("")).alias(f) for f in READING_FIELDS]
    return F.to_json(F.struct(*fields, send_seconds.alias("ts")))
