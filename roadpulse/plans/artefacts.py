"""Saved artefacts: one folder per fitted model, newest version wins.

Saving never deletes anything: each save writes a new version folder below
the artefact location and finishes with a small manifest, so a reader
always sees a complete artefact (the newest manifest), and saving again
supersedes the previous version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version(base: str) -> tuple[str, str]:
    """A fresh version name and its folder below ``base``."""
    version = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:6]}"
    return version, f"{base.rstrip('/')}/{version}"


def write_manifest(spark: SparkSession, folder: str, version: str, kind: str, **info: str) -> None:
    """Write the manifest that marks a version folder complete."""
    row = {"version": version, "kind": kind, **{k: str(v) for k, v in info.items()}}
    spark.createDataFrame([row]).coalesce(1).write.json(f"{folder}/_manifest")


def latest_version(spark: SparkSession, base: str, kind: str) -> str:
    """Folder of the newest complete version of an artefact."""
    manifests = spark.read.json(f"{base.rstrip('/')}/*/_manifest").filter(F.col("kind") == kind)
    row = manifests.agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"no saved {kind} artefact under {base}")
    return f"{base.rstrip('/')}/{row['v']}"


def save_table(df: DataFrame, path: str) -> None:
    """Write a table into a version folder (the folder is new, so nothing is replaced)."""
    df.write.mode("errorifexists").parquet(path)
