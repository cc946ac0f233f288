"""Lines that many documents share, kept in one document only.

Each line becomes a short key. Spark sorts all keys over the cluster, with document and
position as secondary order, so that one pass over the sorted rows meets the first document
of every line. What leaves that pass is one compressed bitmap for each document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.llm.text_batches import LOWER, byte_slices, encoded, word_spans

# Shorter lines are never dropped.
LEAST_CHARS = 10

_ROW = ["high", "low", "doc_id", "version", "line"]


def line_keys(texts: pa.Array, least_chars: int = LEAST_CHARS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number and 128-bit key of every line with at least ``least_chars`` characters.

    A line counts without white space at its ends, and A-Z as a-z.
    """
    data, bounds = encoded(texts)
    breaks = np.flatnonzero(data == 0x0A)
    begins, ends = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    sizes = np.diff(np.searchsorted(breaks, bounds)) + 1
    number = np.arange(len(begins)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)

    word_begins, word_ends, _ = word_spans(data, bounds)
    first, after = np.searchsorted(word_begins, begins), np.searchsorted(word_begins, ends)
    wordy = np.flatnonzero(after > first)
    begins, ends = word_begins[first[wordy]], word_ends[after[wordy] - 1]
    content = LOWER[data].tobytes()
    digests, long_enough = bytearray(), []
    for place, a, b in zip(wordy.tolist(), begins.tolist(), ends.tolist(), strict=True):
        # A character takes one to four bytes, so only short lines need a count.
        if b - a >= least_chars and (b - a >= 4 * least_chars or len(content[a:b].decode()) >= least_chars):
            digests += xxhash.xxh3_128_digest(content[a:b])
            long_enough.append(place)
    kept = np.array(long_enough, np.int64)
    return owner[kept], number[kept], np.frombuffer(bytes(digests), np.int64).reshape(-1, 2)


def _version(text: str) -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(text)


def sorted_line_keys(docs: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """All line keys in one order over the partitions: by key, then document, then position.

    A key that very many documents hold spreads over several partitions, as document and
    position take part in cutting the ranges.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in byte_slices(batches, "text"):
            owner, number, key = line_keys(piece.column("text"), least_chars)
            columns = [key[:, 0], key[:, 1], piece.column("doc_id").take(pa.array(owner)), piece.column("version").take(pa.array(owner)), number]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_ROW)

    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), _version(text).alias("version"), F.col(text).alias("text")
    )
    keyed = rows.mapInArrow(keys, "high long, low long, doc_id long, version long, line long")
    return materialise(keyed.repartitionByRange(*_ROW).sortWithinPartitions(*_ROW))


def _columns(batch: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a partition with the first document that holds it there."""
    first = last = None
    for batch in batches:
        high, low, doc = _columns(batch, ["high", "low", "doc_id"])
        if not len(doc):
            continue
        begin = int(np.flatnonzero((high == high[-1]) & (low == low[-1]))[0])
        first = first or (int(high[0]), int(low[0]), int(doc[0]))
        if last is None or last[:2] != (high[-1], low[-1]):
            last = (int(high[-1]), int(low[-1]), int(doc[begin]))
    if first:
        yield pa.RecordBatch.from_pylist([dict(zip(["high", "low", "doc_id"], row, strict=True)) for row in (first, last)])


def repeated_lines(ordered: DataFrame) -> DataFrame:
    """The lines to drop: doc_id, version, line. ``ordered`` is the result of sorted_line_keys.

    Each task streams its sorted rows and remembers one key at a time. Keys that stand at the
    edge of a partition may have begun in an earlier one; their first documents are found
    beforehand, two keys for each partition.
    """
    edges = ordered.select("high", "low", "doc_id").mapInArrow(_partition_edges, "high long, low long, doc_id long")
    began = {(r.high, r.low): r.doc_id for r in edges.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id")).collect()}

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, keeper = None, 0
        for batch in batches:
            high, low, doc = _columns(batch, ["high", "low", "doc_id"])
            if not len(doc):
                continue
            if key is None:
                key = (int(high[0]), int(low[0]))
                keeper = began[key]
            new = np.concatenate([[key != (high[0], low[0])], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
            keepers = np.concatenate([[keeper], doc[new]])[np.cumsum(new)]
            key, keeper = (int(high[-1]), int(low[-1])), int(keepers[-1])
            yield batch.select(["doc_id", "version", "line"]).filter(pa.array(doc != keepers))

    return ordered.mapInArrow(stream, "doc_id long, version long, line long")


def keep_bitmaps(docs: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row for each document that loses lines: doc_id, version, keep.

    ``keep`` is a zlib-compressed bitmap with a bit for each line, highest bit first: 1 keeps
    the line, 0 drops it. Lines after the last dropped one may be missing and are kept.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column("lines")
            values, ends = lines.flatten().to_numpy(), np.cumsum(lines.value_lengths().to_numpy())
            bitmaps = []
            for dropped in np.split(values, ends[:-1]) if len(ends) else []:
                keep = np.ones(dropped.max() // 8 * 8 + 8, bool)
                keep[dropped] = False
                bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(bitmaps, pa.binary())], names=["doc_id", "version", "keep"]
            )

    dropped = repeated_lines(sorted_line_keys(docs, text, least_chars))
    listed = dropped.groupBy("doc_id", "version").agg(F.collect_list("line").alias("lines"))
    return listed.mapInArrow(pack, "doc_id long, version long, keep binary")


def _kept_text(text: str, bitmap: bytes) -> tuple[str, int]:
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)].tolist()
    kept = [line for line, stays in zip(lines, keep, strict=False) if stays] + lines[len(keep) :]
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every document without the lines that an earlier one holds: doc_id, text, n_lines, n_dropped.

    Lines are compared without white space at their ends and with A-Z as a-z. One of at least
    ``least_chars`` characters stays only in the smallest doc_id that holds it, where all its
    repeats stay too. ``n_lines`` counts the lines before dropping. A null or empty text is
    one empty line. Rows that repeat a doc_id count as one document. Rows without a doc_id
    keep all lines and take none from others.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in byte_slices(batches, "text"):
            texts, bitmaps = pc.fill_null(piece.column("text"), ""), piece.column("keep")
            touched = bitmaps.is_valid()
            made = [_kept_text(t, b) for t, b in zip(texts.filter(touched).to_pylist(), bitmaps.filter(touched).to_pylist(), strict=True)]
            dropped = np.zeros(len(texts), np.int64)
            dropped[touched.to_numpy(zero_copy_only=False)] = [n for _, n in made]
            kept = pc.replace_with_mask(texts, touched, pa.array([t for t, _ in made], texts.type))
            n_lines = pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), kept, n_lines, pa.array(dropped)], names=["doc_id", "text", "n_lines", "n_dropped"]
            )

    bitmaps = keep_bitmaps(docs, text, least_chars)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _version(text).alias("version"), F.col(text).alias("text"))
    joined = texts.join(bitmaps, ["doc_id", "version"], "left").select("doc_id", "text", "keep")
    return joined.mapInArrow(apply, "doc_id long, text string, n_lines long, n_dropped long")
