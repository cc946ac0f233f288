"""Bounded samples of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Rows of ``docs`` with their 0/1 ``label``, at most ``rows_per_class`` of each class.

    Only labels of documents in ``docs`` are sampled, so the sample is full whenever enough of
    them exist. They are taken in hash order of doc_id, which is a fixed pseudo-random order.
    The chosen ids are broadcast: they are at most ``2 * rows_per_class`` pairs of numbers, so
    the texts are neither shuffled nor collected beyond the sample. Null labels are left out.
    """
    named = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    usable = materialise(named.join(docs.select("doc_id"), "doc_id", "left_semi"))
    order = F.xxhash64("doc_id")
    picked = [usable.where(F.col("label") == value).orderBy(order, "doc_id").limit(rows_per_class) for value in (0, 1)]
    return docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
