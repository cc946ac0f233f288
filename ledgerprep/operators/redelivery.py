"""Keeping only the latest delivery of each extract file.

Source systems re-send files: a re-delivery has the same ``file_name``, a later
``received_at`` and a new ``extract_id``, and its lines replace the earlier delivery's. The
journal table is partitioned by a hash bucket of the file name, so replacing one file's
lines rewrites one bucket, not the table, and the number of partitions stays fixed however
many files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise

BUCKET = "file_bucket"
DEFAULT_BUCKETS = 256


def winning_extracts(extracts: DataFrame) -> DataFrame:
    """Per file name, the delivery that wins: latest ``received_at``, ties to the larger id.

    Columns: ``file_name, extract_id``. A partial ``max_by`` per file name.
    """
    return extracts.groupBy("file_name").agg(F.max_by("extract_id", F.struct("received_at", "extract_id")).alias("extract_id"))


def file_bucket(file_name: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a file name: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(file_name), F.lit(buckets)).cast("int")


def merge_deliveries(
    lines: DataFrame,
    extracts: DataFrame,
    existing: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rows of the journal table after merging newly delivered ``lines``.

    ``extracts`` lists every delivery known so far. ``existing`` is the current table (with
    ``file_name`` and the bucket column), if any; only its buckets touched by the new lines
    or holding lines of a delivery that has since lost are read, and rows of deliveries present in ``lines`` are replaced by the new copy. The
    result holds, for every touched bucket, exactly the lines of each file's winning
    delivery, with repeated lines kept. A bucket left without lines gets one row without an
    extract, so that overwriting clears it; readers skip such rows. With ``existing`` the result
    is materialised, so it can overwrite the buckets it was read from.
    """
    winners = winning_extracts(extracts)
    names = extracts.select("extract_id", "file_name")
    incoming = lines.join(names, "extract_id").withColumn(BUCKET, file_bucket(F.col("file_name"), buckets))
    combined = incoming
    if existing is not None:
        # A file delivered again without lines touches its bucket through its old lines.
        stale = existing.join(winners, "extract_id", "left_anti").select(BUCKET)
        touched = materialise(incoming.select(BUCKET).unionByName(stale).distinct())
        delivered = incoming.select("extract_id").distinct()
        # Rows of a delivery that arrives again are replaced by its new copy, not kept twice.
        previous = existing.join(touched, BUCKET, "left_semi").join(delivered, "extract_id", "left_anti")
        combined = previous.unionByName(incoming)
    kept = combined.join(winners.select("extract_id"), "extract_id", "left_semi")
    if existing is None:
        return kept
    kept = materialise(kept)
    emptied = touched.join(kept.select(BUCKET).distinct(), BUCKET, "left_anti")
    return kept.unionByName(emptied, allowMissingColumns=True)
