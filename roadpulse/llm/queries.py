"""One job for each text operator over the tables of a data folder.

Each takes ``(spark, data_dir)``, applies its operator to a whole table and
returns the full result as columns that are easy to compare and to join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm import clusters, contamination, licences, mixing, neardup, packing, quality, sharding, substrings, tokens, toxicity, warc
from roadpulse.session import new_work_dir, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, equal payloads once, and read the archives back."""
    path = new_work_dir(spark, "archive")
    warc.write_pages(_table(spark, data_dir, "pages"), path)
    return warc.read_pages(spark, path, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(sized, 24).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of all documents in order of their ids, and summarise what was stored."""
    path = new_work_dir(spark, "tokens")
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens.write_token_store(_table(spark, data_dir, "documents"), path, model)
    return tokens.id_checksums(tokens.read_token_store(spark, path))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that appeared before."""
    cut = substrings.without_repeats(_table(spark, data_dir, "documents"), 100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, labels))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    sized = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(sized, F.col("size")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    return neardup.near_duplicates(_table(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _table(spark, data_dir, "documents")
    return licences.find_licences(docs, licences.train(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that appears in a document, small edits allowed."""
    return contamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    judged = quality.judge_quality(docs)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, with the spread of its cluster and of all."""
    assigned, centroids = clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    total = F.sum("inertia").over(Window.partitionBy(F.lit(0)))  # over the 16 centroids
    summary = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"), digest)
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every tokenised document lies in training windows of 4096 ids."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE)
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), model)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
