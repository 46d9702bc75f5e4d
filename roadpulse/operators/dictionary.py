"""Frequency-ranked category dictionaries, kept as tables rather than driver arrays.

A dictionary maps each distinct text of an input column to a dense index: 0
for the most frequent text, ties by ascending code-point order.  The time
dictionary grows with the data, so labels never travel to the driver:
ranking is a range-partitioned sort plus per-partition offsets (only one
row per partition reaches a window), and applying is a join that broadcasts
the most frequent labels only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import format_batch_time
from roadpulse.operators.prepare import COMPLETE_READINGS_SQL as _COMPLETE
from roadpulse.operators.prepare import TYPED_READINGS_SQL as _TYPED
from roadpulse.operators.messages import TYPED_MESSAGES_SQL as _TYPED_MESSAGES
from roadpulse.session import checkpoint_root

HANDLE_INVALID = ("keep", "skip", "error")
# Labels of one dictionary that are broadcast: its most frequent ones.
BROADCAST_LABELS = 10_000


def default_dictionary_inputs() -> dict[str, Column]:
    """The trainer's dictionaries: vehicle, class and the whole-second time text."""
    return {
        "id": F.col("vehicle_id"),
        "type": F.col("vehicle_type"),
        "timestamp": format_batch_time(F.col("reading_time")),
    }


def label_frequencies(df: DataFrame, inputs: dict[str, Column]) -> DataFrame:
    """Rows per (input_col, label) over non-NULL labels, combined map-side."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("input_col"), v.alias("label")) for k, v in inputs.items()])).alias(
            "e"
        )
    ).select("e.input_col", "e.label")
    return (
        stacked.filter(F.col("label").isNotNull())
        .groupBy("input_col", "label")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def rank_labels(freq: DataFrame, first_by: tuple[str, ...] = ()) -> DataFrame:
    """Dense ``label_index`` per input_col by the columns ``first_by``, falling frequency, then ascending label.

    The sorted ranges are checkpointed so positions are stable, then each
    row's index is its partition's offset plus its position in the partition.
    """
    spark = freq.sparkSession
    checkpoint_root(spark)
    order = [F.col("input_col"), *map(F.col, first_by), F.col("frequency").desc(), F.col("label")]
    # No fixed partition count: adaptive execution may merge neighbouring
    # ranges, which keeps them in order.
    ordered = (
        freq.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "input_col",
            *first_by,
            "label",
            "frequency",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        .checkpoint(eager=True)
    )
    blocks = ordered.groupBy("_pid", "input_col").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("input_col").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_pid", "input_col", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), ["_pid", "input_col"])
    return ranked.select(
        "input_col",
        "label",
        (F.col("_off") + F.col("_pos") - F.col("_first")).cast("int").alias("label_index"),
        "frequency",
        *first_by,
    )


def fit_dictionaries(complete: DataFrame, inputs: dict[str, Column] | None = None) -> DataFrame:
    """Fit dictionaries over the given inputs: (input_col, label, label_index, frequency)."""
    return rank_labels(label_frequencies(complete, inputs or default_dictionary_inputs()))


def indexer_entries_for(category_index: DataFrame, indexer_id: str) -> DataFrame:
    """The (input_col, label, label_index) rows of one saved indexer."""
    return category_index.filter(F.col("indexer_id") == indexer_id).select("input_col", "label", "label_index")


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of labels of every input column, in one small aggregate."""
    return {r["input_col"]: r["n"] for r in dictionary.groupBy("input_col").agg(F.count(F.lit(1)).alias("n")).collect()}


def dictionary_size(dictionary: DataFrame, input_col: str) -> int:
    """Number of labels of one input column (a single fitted parameter)."""
    return dictionary.filter(F.col("input_col") == input_col).count()


def lookup_index(
    df: DataFrame,
    dictionary: DataFrame,
    input_col: str,
    source: Column,
    output: str,
    handle_invalid: str = "keep",
    size: int | None = None,
) -> DataFrame:
    """Add ``output`` = index of ``source`` in one input column of a dictionary.

    NULL or unseen texts get ``size`` under ``keep``, drop the row under
    ``skip`` and fail the job under ``error``.

    Indexes rank labels by frequency, so the first ``BROADCAST_LABELS`` cover
    the hot ones.  They are broadcast; only rows they do not settle are
    looked up in the rest of a larger dictionary by a shuffled join.  ``df``
    is then read twice, so it should be a table or cached.
    """
    if handle_invalid not in HANDLE_INVALID:
        raise ValueError(f"handle_invalid must be one of {HANDLE_INVALID}")
    n = dictionary_size(dictionary, input_col) if size is None else size
    label, index, key = f"_{output}_label", f"_{output}_index", f"_{output}_key"
    entries = dictionary.filter(F.col("input_col") == input_col).select(F.col("label").alias(label), F.col("label_index").alias(index))
    head = F.broadcast(entries.filter(F.col(index) < BROADCAST_LABELS))
    joined = df.withColumn(key, source).join(head, F.col(key) == F.col(label), "left")
    if n > BROADCAST_LABELS:
        rest = entries.filter(F.col(index) >= BROADCAST_LABELS).select(F.col(label).alias("_rest_label"), F.col(index).alias("_rest_index"))
        is_open = F.col(index).isNull() & F.col(key).isNotNull()
        # A stream stays whole, as its state would be kept twice otherwise; its micro-batches are small.
        whole = df.isStreaming
        looked_up = (joined if whole else joined.filter(is_open)).join(rest, F.col(key) == F.col("_rest_label"), "left")
        looked_up = looked_up.withColumn(index, F.coalesce(index, "_rest_index")).drop("_rest_label", "_rest_index")
        joined = looked_up if whole else joined.filter(~is_open).unionByName(looked_up)
    found = F.col(f"_{output}_index")
    if handle_invalid == "keep":
        value = F.coalesce(found, F.lit(n))
    elif handle_invalid == "skip":
        joined = joined.filter(found.isNotNull())
        value = found
    else:
        message = F.concat(
            F.lit(f"unseen or NULL {input_col} label: "), F.coalesce(F.col(f"_{output}_key"), F.lit("NULL"))
        )
        value = F.when(found.isNull(), F.raise_error(message)).otherwise(found)
    return joined.withColumn(output, value.cast("double")).drop(
        f"_{output}_key", f"_{output}_label", f"_{output}_index"
    )


def unseen_labels(batch: DataFrame, stream: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Texts of vehicle and class (NULL included) that the dictionary lacks, counted per input.

    ``batch`` and ``stream`` are typed readings; counts are combined map-side
    before an anti join with the dictionary entries.
    """

    def stack(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    F.struct(F.lit("id").alias("input_col"), F.col("vehicle_id").alias("label")),
                    F.struct(F.lit("type").alias("input_col"), F.col("vehicle_type").alias("label")),
                )
            ).alias("e"),
        ).select("e.input_col", "e.label", F.lit(source).alias("source"))

    both = stack(batch, "batch").unionByName(stack(stream, "stream"))
    counts = both.groupBy("input_col", "label").agg(
        F.sum(F.when(F.col("source") == "batch", 1).otherwise(0)).cast("bigint").alias("batch_rows"),
        F.sum(F.when(F.col("source") == "stream", 1).otherwise(0)).cast("bigint").alias("stream_rows"),
    )
    known = dictionary.select("input_col", "label")
    return counts.join(known, ["input_col", "label"], "left_anti")


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

INDEX_FIT_SQL = f"""SELECT input_col, label,
  CAST(row_number() OVER (PARTITION BY input_col ORDER BY frequency DESC, label) - 1 AS INTEGER) AS label_index, frequency
FROM (SELECT input_col, label, count(*) AS frequency FROM (
  SELECT 'id' AS input_col, vehicle_id AS label FROM ({_COMPLETE})
  UNION ALL SELECT 'type', vehicle_type FROM ({_COMPLETE})
  UNION ALL SELECT 'timestamp', strftime(reading_time, '%m-%d-%Y %H:%M:%S') FROM ({_COMPLETE}))
  GROUP BY ALL)"""

INDEX_APPLY_SQL = f"""WITH ci AS (SELECT * FROM category_index WHERE indexer_id = 'idx-20240228')
SELECT t.reading_time, t.vehicle_id, t.vehicle_type,
  CAST(coalesce(i.label_index, (SELECT count(*) FROM ci WHERE input_col = 'id')) AS DOUBLE) AS id_num,
  CAST(coalesce(y.label_index, (SELECT count(*) FROM ci WHERE input_col = 'type')) AS DOUBLE) AS type_num
FROM ({_TYPED}) t
LEFT JOIN ci i ON i.input_col = 'id' AND i.label = t.vehicle_id
LEFT JOIN ci y ON y.input_col = 'type' AND y.label = t.vehicle_type"""

UNSEEN_CATEGORIES_SQL = f"""WITH ci AS (SELECT * FROM category_index WHERE indexer_id = 'idx-20240228'),
x AS (SELECT 'id' AS input_col, vehicle_id AS label, 1 AS b, 0 AS s FROM ({_TYPED})
  UNION ALL SELECT 'type', vehicle_type, 1, 0 FROM ({_TYPED})
  UNION ALL SELECT 'id', vehicle_id, 0, 1 FROM ({_TYPED_MESSAGES})
  UNION ALL SELECT 'type', vehicle_type, 0, 1 FROM ({_TYPED_MESSAGES}))
SELECT input_col, label, sum(b) AS batch_rows, sum(s) AS stream_rows FROM x
WHERE NOT EXISTS (SELECT 1 FROM ci WHERE ci.input_col = x.input_col AND ci.label = x.label)
GROUP BY input_col, label"""
