"""Whole texts in Arrow batches: byte-bounded slices, word spans and word hashes in numpy.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D). These bytes never
occur inside a UTF-8 sequence, so words can be found on the encoded bytes of many texts at
once without decoding them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text bytes handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 2_000_000

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_HASHED_BYTES = 1 << 20

# Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds at most ``limit`` bytes.

    Every slice has at least one row, so a text longer than the limit comes alone. No text
    is cut and no row is dropped.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array, and the offset at which each begins (one more at the end).

    A null text is empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(
    data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (one more at the end).

    ``breaks`` tells for each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]  # a text's first byte begins a word, the byte before ends one
    first[cuts] = inside[cuts + 1]
    last[cuts - 1] = inside[cuts]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        for base in (_BASE, _INVERSE):
            factors = np.full(max(n, _HASHED_BYTES + 1), base, dtype=np.uint64)
            factors[0] = 1
            made = np.multiply.accumulate(factors)
            if base == _BASE:
                _powers = made
            else:
                _inverse_powers = made
    return _powers, _inverse_powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans hash alike on every machine.

    Spans must be in order and not overlap. Prefix sums of a polynomial give the hashes of
    many spans in a few passes over the bytes, about a million bytes at a time.
    """
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + _HASHED_BYTES, side="right")))
        first, last = starts[done:upto] - origin, ends[done:upto] - origin
        part = data[origin : origin + last[-1]]
        powers, inverse = _grown_powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * powers[: len(part)], out=sums[1:])
        hashes[done:upto] = mixed((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
        done = upto
    return hashes


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes, in order."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = mixed(total * np.uint64(_BASE) + words[k : k + n])
    return total


def per_text_sum(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of per-word ``values`` for each text, given the texts' first word indexes."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[firsts[1:]] - sums[firsts[:-1]]


def map_texts(
    docs: DataFrame,
    text: str,
    keep: list[str],
    schema: str,
    work: Callable[[pa.Array], dict[str, object]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to whole texts in byte-bounded slices and return ``keep`` plus its columns.

    ``work`` gets the slice's texts and returns one array per column named in ``schema``
    (a DDL list), one value per text. Only ``keep`` and the text leave the scan.
    """
    made = [field.split()[0] for field in schema.split(",")]
    kept_schema = [docs.schema[c] for c in keep]
    out = StructType([*kept_schema, *StructType.fromDDL(schema).fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in byte_slices(batches, held, slice_bytes):
            columns = work(piece.column(held))
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(i) for i in range(len(keep))), *(pa.array(columns[c]) for c in made)],
                names=[*keep, *made],
            )

    held = text if text in keep else "__text"
    return docs.select(*keep, *([] if text in keep else [F.col(text).alias(held)])).mapInArrow(apply, out)
