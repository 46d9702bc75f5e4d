"""Dictionaries that grow with the fleet, while models fitted on them stay valid.

New labels are numbered on from the last index, in the order of the days on
which they first appeared, so no label ever changes its index.  Each label
keeps that day, which gives the dictionary back as it stood on any date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.functions import utc_date
from roadpulse.operators.dictionary import rank_labels
from roadpulse.operators.prepare import COMPLETE_READINGS_SQL
from roadpulse.streaming.batchlog import BatchLog

ENTRIES = "input_col string, label string, label_index int, added_on date"


def new_labels(complete: DataFrame, known: DataFrame) -> DataFrame:
    """The vehicle and class texts of complete readings that ``known`` lacks, numbered on from its greatest indexes.

    Labels follow each other by the UTC day of their first reading, then by
    falling number of readings on that day, then by text.  One pass over any
    number of days gives the same indexes as one update per day.
    """
    texts = {"id": "vehicle_id", "type": "vehicle_type"}
    pairs = F.array(*[F.struct(F.lit(name).alias("input_col"), F.col(text).alias("label")) for name, text in texts.items()])
    stacked = complete.select(utc_date(F.col("reading_time")).alias("added_on"), F.inline(pairs))
    per_day = stacked.groupBy("input_col", "label", "added_on").agg(F.count(F.lit(1)).alias("frequency"))
    first = per_day.groupBy("input_col", "label").agg(F.min(F.struct("added_on", "frequency")).alias("f")).select("input_col", "label", "f.*")
    ranked = rank_labels(first.join(known, ["input_col", "label"], "left_anti"), first_by=("added_on",))
    # One row per input column.
    sizes = known.groupBy("input_col").agg((F.max("label_index") + 1).alias("next"))
    index = (F.col("label_index") + F.coalesce("next", F.lit(0))).cast("int").alias("label_index")
    return ranked.join(F.broadcast(sizes), "input_col", "left").select("input_col", "label", index, "added_on")


def as_of(entries: DataFrame, day: date) -> DataFrame:
    """The dictionary as it stood at the end of ``day``; models saved then score with it."""
    return entries.where(F.col("added_on").isNull() | (F.col("added_on") <= F.lit(day)))


class GrowingDictionary:
    """A saved dictionary (``base``) and the labels added since, which are kept below ``folder``.

    Loads of readings are numbered in order of time.  Repeating one that was
    interrupted or finished gives the same labels again, not further ones.
    """

    def __init__(self, folder: str, base: DataFrame):
        self.base = base.select("input_col", "label", "label_index", F.lit(None).cast("date").alias("added_on"))
        self.log = BatchLog(folder, StructType.fromDDL(ENTRIES))

    def entries(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All labels, or those known ``before`` a load."""
        added = self.log.read(spark)
        if before is not None:
            added = added.where(F.col("batch_id") < before)
        return self.base.unionByName(added.drop("batch_id"))

    def update(self, complete: DataFrame, load: int) -> None:
        """Add the labels of one load of complete readings."""
        self.log.write(new_labels(complete, self.entries(complete.sparkSession, before=load)), load)


# --- DuckDB reference SQL (views named after the tables) ---------------------------------

INDEX_UPDATE_SQL = f"""WITH old AS (SELECT * FROM category_index WHERE indexer_id = 'idx-20240228' AND input_col IN ('id', 'type')),
x AS (SELECT 'id' AS input_col, vehicle_id AS label, CAST(reading_time AS DATE) AS day FROM ({COMPLETE_READINGS_SQL})
  UNION ALL SELECT 'type', vehicle_type, CAST(reading_time AS DATE) FROM ({COMPLETE_READINGS_SQL})),
n AS (SELECT input_col, label, day, count(*) AS frequency FROM x
  WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.input_col = x.input_col AND old.label = x.label)
  GROUP BY input_col, label, day QUALIFY day = min(day) OVER (PARTITION BY input_col, label))
SELECT input_col, label, label_index, NULL AS added_on FROM old
UNION ALL SELECT input_col, label, CAST(coalesce((SELECT max(label_index) + 1 FROM old WHERE old.input_col = n.input_col), 0)
  + row_number() OVER (PARTITION BY input_col ORDER BY day, frequency DESC, label) - 1 AS INTEGER), day FROM n"""
