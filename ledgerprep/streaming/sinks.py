"""Idempotent micro-batch sinks for stateful streaming jobs.

A stateful query (update output mode) emits, per micro-batch, the rows whose state changed.
:class:`ChangeLog` appends them to a Parquet table partitioned by batch id; a micro-batch
that is re-run after a failure overwrites its own partition, so a restart never writes a
row twice. :func:`latest_rows` reads the log as the current table: for each key, the row of
the latest batch.

Given its keys, a change log also writes a snapshot every ``snapshot_every`` batches: the
current table as of that batch, in a sibling folder partitioned by the batch it covers.
:func:`current_rows` then reads the newest snapshot plus only the batches after it, so
reading the current table does not get slower as the stream runs for months.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.config import table_exists

BATCH = "_batch_id"


class ChangeLog:
    """``foreachBatch`` writer appending each micro-batch under its own batch partition.

    ``transform`` may turn the micro-batch into the rows to log (for example a recompute
    for the keys the batch touched); it receives the batch DataFrame and its id.
    """

    def __init__(
        self,
        path: str,
        transform: Callable[[DataFrame, int], DataFrame] | None = None,
        keys: Sequence[str] | None = None,
        snapshot_every: int = 0,
    ):
        self.path = path
        self.transform = transform
        self.keys = list(keys) if keys else None
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch, batch_id) if self.transform else batch
        _write_partition(rows, self.path, BATCH, batch_id)
        if self.keys and self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            spark = batch.sparkSession
            upto = current_rows(spark, self.path, self.keys, upto=batch_id, with_batch=True)
            _write_partition(upto, snapshot_path(self.path), SNAPSHOT, batch_id)


SNAPSHOT = "_upto_batch"


def snapshot_path(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _write_partition(df: DataFrame, path: str, column: str, batch_id: int) -> None:
    """Write one partition folder whole; one without rows still records the columns."""
    df.write.mode("overwrite").parquet(f"{path}/{column}={batch_id}")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A change log, every batch's rows with their batch id."""
    return spark.read.parquet(path).withColumn(BATCH, F.col(BATCH).cast("long"))


def log_exists(spark: SparkSession, path: str) -> bool:
    """Whether a change log has been written at ``path``."""
    return table_exists(spark, path)


def current_rows(
    spark: SparkSession, path: str, keys: Sequence[str], upto: int | None = None, with_batch: bool = False
) -> DataFrame:
    """The current table of a change log (as of batch ``upto`` when given): the newest
    snapshot at or before it, overlaid with the batches written after the snapshot."""
    log = read_log(spark, path)
    if upto is not None:
        log = log.where(F.col(BATCH) <= upto)
    snapshots = snapshot_path(path)
    if log_exists(spark, snapshots):
        snaps = spark.read.parquet(snapshots)
        if upto is not None:
            snaps = snaps.where(F.col(SNAPSHOT) < upto)
        newest = snaps.select(F.max(SNAPSHOT)).scalar()
        base = snaps.where(F.col(SNAPSHOT) == newest).drop(SNAPSHOT)
        log = base.unionByName(log.where(F.col(BATCH) > F.coalesce(newest, F.lit(-1))))
    return latest_rows(log, keys, with_batch)


def latest_rows(log: DataFrame, keys: Sequence[str], with_batch: bool = False) -> DataFrame:
    """For each key, the row written by the latest batch (NULL keys compare equal).

    The choice is a ``max_by`` aggregate on the batch id, computed per task before the
    shuffle, so a key updated in every batch still costs one row per task.
    """
    values = [c for c in log.columns if c not in set(keys) and c != BATCH]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_row"), F.max(BATCH).alias(BATCH)
    )
    extra = [BATCH] if with_batch else []
    return latest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in values], *extra)

