"""Where jobs put the tables and checkpoints they create.

Jobs write into a fresh folder below the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage that
survives the loss of any executor.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a local session gets a temporary folder; a cluster
    session raises, since a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="roadpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Spark's default largest generated method (the JVM's own limit on method size).
_SPARK_DEFAULT_HUGE_METHOD = "65535"
# HotSpot does not JIT-compile methods above this many bytes of bytecode.
HOTSPOT_HUGE_METHOD_LIMIT = "8000"


def tune_session(spark: SparkSession) -> None:
    """Apply the session settings these jobs rely on, unless the caller chose otherwise.

    Typing a reading fuses many expressions into one generated method; above
    8000 bytes of bytecode HotSpot leaves such a method interpreted, which is
    several times slower than Spark's per-operator code.  Spark's own advice
    for HotSpot is to cap whole-stage methods at that size, so when the
    session still has Spark's default cap it is lowered to 8000.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _SPARK_DEFAULT_HUGE_METHOD) == _SPARK_DEFAULT_HUGE_METHOD:
        spark.conf.set(key, HOTSPOT_HUGE_METHOD_LIMIT)
