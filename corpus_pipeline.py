"""Prepare a corpus for training: clean, deduplicate, decontaminate, mix and shard documents.

``run(spark, data_dir)`` applies the stages in order to the ``documents`` table
of a data folder.  Each stage writes what it keeps, and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.contamination import without_leaks
from roadpulse.llm.mixing import mixed_documents
from roadpulse.llm.neardup import near_duplicates
from roadpulse.llm.quality import judge_quality
from roadpulse.llm.sharding import shuffle_into_shards
from roadpulse.session import new_work_dir, table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows once.

    Ids are compared as text, a missing one as an empty text, so that one exchange of the documents serves both the
    join and the removal of repeated rows.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id")
    kept = near_duplicates(docs).where("kept").select(key)
    return docs.select("*", key).join(kept, "_id", "left_semi").dropDuplicates(["_id", "text"]).drop("_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, three times at most."""
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in random order, with their shard and place there."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
