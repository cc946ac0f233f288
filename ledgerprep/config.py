"""Session-level helpers: where jobs write their tables and checkpoints.

Jobs that persist results (cleaned journals, findings, stream checkpoints) write below one
shared work folder. On a cluster that folder is the session's ``spark.checkpoint.dir``, which
must be storage every executor can reach. Only a local-mode session without that setting
gets a fresh temporary folder, so tests and single-machine runs need no setup.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, taken from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a new temporary folder
    is created and recorded as the session's checkpoint folder. A cluster session without
    the setting is an error: a machine-local folder would lose data with its executor.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Remote (Spark Connect) sessions have no SparkContext to ask.
            configured = None
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="ledgerprep-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    folder = work_dir(spark)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A folder, unique to this run, under the work folder for one job's outputs."""
    return os.path.join(work_dir(spark), job_name, uuid.uuid4().hex)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts the lineage so later steps that read ``df`` several times do not recompute it,
    and a lost executor costs a re-read instead of a recomputation. Uses a reliable
    checkpoint in the work folder (see :func:`work_dir`), never executor-local storage.
    """
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``, on any file system Spark reads."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
