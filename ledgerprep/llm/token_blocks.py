"""Token ids in compact binary files: patched frame-of-reference blocks.

A file holds the ids of consecutive documents in blocks of 4,096. Each block stores its
smallest id, the differences from it packed at a width that fits most of them, and a list of
the exceptions. An index at the end gives where each block starts and how many ids each
document has, so a reader can fetch any document without the rest.

File: blocks, then doc_ids, id counts and block starts as little-endian 64-bit integers,
then their two lengths, and the mark ``PFORIDS1``.
Block: ids (u32), minimum (u32), width (u32), exceptions (u32), packed 64-bit words,
exception places (u16), exception differences (u32).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.llm.storage import resolve, write_file
from ledgerprep.llm.text_batches import byte_slices
from ledgerprep.llm.tokenizing import BATCH_BYTES, token_ids

BLOCK_IDS = 4096
FITTING_PERCENTILE = 98
MARK = b"PFORIDS1"


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values, each below ``2**width``, as rows of ``width`` 64-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T).astype(np.uint64)
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane in range(64 if width else 0):
        word, shift = divmod(lane * width, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _unpacked(words: np.ndarray, width: int, rows: int) -> np.ndarray:
    """The inverse of ``_packed``."""
    if not width:
        return np.zeros(rows * 64, np.uint32)
    words = np.ascontiguousarray(words.reshape(rows, width).T)
    lanes = np.empty((64, rows), np.uint32)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = value & np.uint64((1 << width) - 1)
    return np.ascontiguousarray(lanes.T).ravel()


def encode_blocks(ids: np.ndarray, size: int = BLOCK_IDS) -> list[bytes]:
    """Blocks of ``size`` ids each; the number of ids must be a multiple of it.

    Blocks of one width are packed together.
    """
    table = ids.reshape(-1, size)
    lows = table.min(axis=1)
    offsets = np.zeros((len(table), -(-size // 64) * 64), np.uint32)
    offsets[:, :size] = table - lows[:, None]
    place = min(size - 1, size * FITTING_PERCENTILE // 100)
    fitting = np.partition(offsets[:, :size], place, axis=1)[:, place]
    widths = np.frexp(fitting.astype(np.float64))[1]  # bits of the fitting value
    made: list[bytes] = [b""] * len(table)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        values = offsets[rows]
        block, outside = np.nonzero(values >> np.uint32(width)) if width < 32 else (rows[:0], rows[:0])
        exceptions = values[block, outside].astype("<u4")
        values[block, outside] = 0
        packed = _packed(values.ravel(), width).astype("<u8").reshape(len(rows), -1)
        edges = np.searchsorted(block, np.arange(len(rows) + 1))
        for i, row in enumerate(rows):
            part = slice(edges[i], edges[i + 1])
            head = np.array([size, lows[row], width, edges[i + 1] - edges[i]], "<u4")
            made[row] = b"".join([head.tobytes(), packed[i].tobytes(), outside[part].astype("<u2").tobytes(), exceptions[part].tobytes()])
    return made


def decode_blocks(data: bytes | memoryview, starts: list[int]) -> np.ndarray:
    """The ids of the blocks that begin at the given bytes, in order; blocks of one shape are unpacked together."""
    heads = np.array([np.frombuffer(data, "<u4", 4, s) for s in starts]).reshape(-1, 4).astype(np.int64)
    ends = np.cumsum(heads[:, 0])
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint32)
    for n, width in np.unique(heads[:, [0, 2]], axis=0).tolist():
        rows, words = np.flatnonzero((heads[:, 0] == n) & (heads[:, 2] == width)), -(-n // 64) * width
        packed = np.concatenate([np.frombuffer(data, "<u8", words, starts[r] + 16) for r in rows])
        values = _unpacked(packed, width, len(rows) * -(-n // 64)).reshape(len(rows), -1)
        for i, row in enumerate(rows):
            low, n_outside, at = heads[row, 1], heads[row, 3], starts[row] + 16 + 8 * words
            outside = np.frombuffer(data, "<u2", n_outside, at)
            values[i, outside] = np.frombuffer(data, "<u4", n_outside, at + 2 * n_outside)
            ids[ends[row] - n : ends[row]] = values[i, :n] + np.uint32(low)
    return ids


def _file_parts(pieces: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], totals: list[int]) -> Iterator[bytes]:
    """The bytes of a file from batches of (doc_ids, id counts, ids); sums go to ``totals``."""
    rest = np.zeros(0, np.uint32)
    doc_ids, sizes, starts, place = [], [], [], 0
    for some_ids, some_sizes, ids in pieces:
        doc_ids.append(some_ids)
        sizes.append(some_sizes)
        rest = np.concatenate([rest, ids])
        whole = len(rest) // BLOCK_IDS * BLOCK_IDS
        for block in encode_blocks(rest[:whole]) if whole else []:
            starts.append(place)
            place += len(block)
            yield block
        rest = rest[whole:]
    if len(rest):
        starts.append(place)
        yield encode_blocks(rest, len(rest))[0]
    sizes = np.concatenate(sizes)
    totals[:] = [len(sizes), int(sizes.sum())]
    yield np.concatenate([*doc_ids, sizes, np.array([*starts, len(sizes), len(starts)], np.int64)]).astype("<i8").tobytes()
    yield MARK


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id``, and write one file per partition of ``docs``.

    Documents keep the order of the partitions and of the rows in them, so sort ``docs``
    first if the order matters. Null texts are empty and hold only the end id; a null doc_id
    is stored as the smallest 64-bit integer. Returns the files: part, file, n_docs,
    n_tokens, and start, the number of ids in all earlier files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def pieces() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for piece in byte_slices(batches, "text", BATCH_BYTES):
                ids, firsts = token_ids(piece.column("text"), tokenizer_file)
                yield piece.column("doc_id").to_numpy(zero_copy_only=False), np.diff(firsts) + 1, np.insert(ids, firsts[1:], end_id)

        source = pieces()
        first = next(source, None)
        if first is None:
            return
        totals: list[int] = []
        file = f"{folder}/part-{part:06d}.ids"

        def all_pieces() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            yield first
            yield from source

        write_file(file, _file_parts(all_pieces(), totals))
        yield pa.RecordBatch.from_pylist([{"part": part, "file": file, "n_docs": totals[0], "n_tokens": totals[1]}])

    narrow = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col(text).alias("text"))
    files = materialise(narrow.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"))
    # One short row per file, so one task can add them up.
    earlier = F.sum("n_tokens").over(_before())
    return files.withColumn("start", F.coalesce(earlier, F.lit(0)))


def _before():
    from pyspark.sql import Window

    return Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def read_file(file: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of a file in order, in batches of (doc_ids, id counts, ids)."""
    store, path = resolve(file)
    with store.open_input_file(path) as source:
        size = source.size()
        tail = source.read_at(24, size - 24)
        if tail[16:] != MARK:
            raise ValueError(f"{file} is not a token file")
        n_docs, n_blocks = np.frombuffer(tail, "<i8", 2).tolist()
        index_at = size - 8 * (2 * n_docs + n_blocks) - 24
        index = np.frombuffer(source.read_at(size - 24 - index_at, index_at), "<i8")
        doc_ids, sizes, starts = index[:n_docs], index[n_docs : 2 * n_docs], [*index[2 * n_docs :].tolist(), index_at]
        ends = np.cumsum(sizes)
        done, held = 0, np.zeros(0, np.uint32)
        for block in range(0, n_blocks, 256):
            last = min(block + 256, n_blocks)
            data = source.read_at(starts[last] - starts[block], starts[block])
            held = np.concatenate([held, decode_blocks(data, [s - starts[block] for s in starts[block:last]])])
            passed = ends[done - 1] if done else 0
            ready = int(np.searchsorted(ends, passed + len(held), side="right"))
            if ready > done:
                used = int(ends[ready - 1] - passed)
                yield doc_ids[done:ready], sizes[done:ready], held[:used]
                done, held = ready, held[used:]


def token_file_digest(files: DataFrame) -> DataFrame:
    """Read token files back: doc_id, start, n_tokens and ids_crc32 of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for doc_ids, sizes, ids in read_file(row["file"]):
                    ends = np.cumsum(sizes)
                    content = memoryview(ids.astype("<u4")).cast("B")
                    sums = [zlib.crc32(content[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    start += int(ends[-1])

    # Short rows that stand for much work: a fixed number of tasks keeps them apart.
    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    found = spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))
