"""Streams resume from checkpoints without loss or repeats; points render and deliver."""

import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadpulse import queries as q


def _publish_part(spark, records, topic, scratch, i, parts):
    stage = f"{scratch}/stage-{i}"
    records.filter(F.pmod(F.col("offset"), F.lit(parts)) == i).coalesce(1).write.parquet(stage)
    (name,) = [n for n in os.listdir(stage) if n.endswith(".parquet")]
    os.makedirs(topic, exist_ok=True)
    os.rename(os.path.join(stage, name), os.path.join(topic, f"part-{i}.parquet"))


def _parse_line(line):
    head, fields, millis = re.split(r"(?<!\\) ", line)
    tags = re.split(r"(?<!\\),", head)
    unescape = lambda s: re.sub(r"\\([,= ])", r"\1", s)
    parsed = {"measurement": unescape(tags[0])}
    for t in tags[1:]:
        k, v = re.split(r"(?<!\\)=", t, maxsplit=1)
        parsed[k] = unescape(v)
    values = dict(f.split("=", 1) for f in fields.split(","))
    return parsed, {k: float(v) for k, v in values.items()}, int(millis)


class FlakySender:
    """Fails the first call for every key, then stores the body in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, key, body):
        marker = os.path.join(self.folder, key + ".tried")
        if not os.path.exists(marker):
            os.makedirs(self.folder, exist_ok=True)
            open(marker, "w").close()
            raise IOError("made-up transient failure")
        with open(os.path.join(self.folder, key + ".lp"), "w") as f:
            f.write(body)


def test_rescoring_twice_changes_nothing(spark, small_dir):
    bucket = spark.read.parquet(f"{small_dir}/series_points.parquet")
    model = q.scoring.load_speed_model(q._models(spark, small_dir), q.DEFAULT_MODEL)
    once = q.scoring.rescore_points(bucket, model, q._category_index(spark, small_dir)).select(*bucket.columns)
    twice = q.scoring.rescore_points(once, model, q._category_index(spark, small_dir))
    assert twice.count() == bucket.count()
    assert twice.where("NOT prediction <=> old_prediction").count() == 0
