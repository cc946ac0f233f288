"""Importance resampling: pick raw documents that look like a target text set.

Two generative models over hashed words and word pairs, one of the target texts and one of
all texts, give each document a log importance weight. Adding Gumbel noise and taking the
highest keys draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.llm.labelled import labelled_sample
from ledgerprep.llm.text_batches import byte_slices, encoded, map_texts, per_text_sum, span_hashes, window_hashes, word_spans

BUCKETS = 1 << 14
TARGET_DOCUMENTS = 20_000
_SHIFT = np.uint64(64 - 14)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words, then of all word pairs, and the text index of each."""
    data, bounds = encoded(texts)
    starts, ends, firsts = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    pairs = window_hashes(words, 2)
    whole = owner[:-1] == owner[1:] if len(pairs) else np.zeros(0, bool)
    features = np.concatenate([words >> _SHIFT, pairs[whole] >> _SHIFT]).astype(np.int64)
    return features, np.concatenate([owner, owner[:-1][whole] if len(pairs) else owner[:0]])


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each feature bucket occurs over all texts; at most BUCKETS numbers reach the driver."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for piece in byte_slices(batches, "text"):
            total += np.bincount(hashed_features(piece.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(apply, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def log_weights(docs: DataFrame, target: np.ndarray, raw: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and the log ratio of target to raw likelihood of every whole text."""
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    def weigh(texts: pa.Array) -> dict[str, object]:
        features, owner = hashed_features(texts)
        return {"log_weight": np.bincount(owner, ratio[features], minlength=len(texts))}

    return map_texts(docs, text, keep, "log_weight double", weigh)


def top_keys(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` rows with the highest ``key``, found without sorting all of them.

    Rows are counted in 1,000 equal key ranges; the range that holds the last place is cut
    again until few rows or one value remain in it. Only range counts reach the driver.
    Rows that tie at the last place are taken in doc_id order.
    """
    value = F.col(key)
    found = rows.agg(F.count(key).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).first()
    if size <= 0 or not found.n:
        return rows.limit(0)
    if size >= found.n:
        return rows.where(value.isNotNull())
    above, low, high, inside = 0, found.low, found.high, found.n
    while inside > 10_000 and low < high:
        part = F.least(F.floor((value - low) / (high - low) * 1000), F.lit(999))
        ranges = rows.where(value.between(low, high)).groupBy(part.alias("part"))
        ranges = ranges.agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()
        for r in sorted(ranges, key=lambda r: -r.part):
            if above + r.n >= size:
                low, high, inside = r.low, r.high, r.n
                break
            above += r.n
    last = rows.where(value.between(low, high)).orderBy(value.desc(), "doc_id").limit(size - above)
    return rows.where(value > high).unionByName(last)


def resample(docs: DataFrame, labels: DataFrame, share: float, text: str = "text", seed: int = 5) -> DataFrame:
    """Draw ``share`` of the documents in proportion to their likeness to good text.

    The target model is counted over at most TARGET_DOCUMENTS documents labelled good
    (``labels``: doc_id, quality), the raw model over all documents. Returns doc_id,
    log_weight and sampling_key of the documents drawn. A text without words has weight one.
    Repeated rows get the same key.
    """
    docs = docs.select("doc_id", text)
    good = labelled_sample(docs, labels, "quality", TARGET_DOCUMENTS).where("label = 1")
    target, raw = feature_counts(good, text), feature_counts(docs, text)
    noise = -F.log(-F.log((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) * F.lit(2.0**-53)))
    keyed = materialise(log_weights(docs, target, raw, ["doc_id"], text).withColumn("sampling_key", F.col("log_weight") + noise))
    return top_keys(keyed, "sampling_key", round(share * keyed.count()))
