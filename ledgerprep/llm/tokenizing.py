"""Exact tokenizer output for whole texts, encoding each distinct word once.

A byte-level BPE never merges across the place where a single space follows one word and
opens the next. Texts are cut there, equal pieces are encoded once per batch with the
tokenizers library, and the results are put together again. The ids are those of encoding
each whole text at once.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerprep.llm.text_batches import encoded

# Memory for encoded pieces that a worker remembers between batches. Texts without spaces are
# pieces of any length, so it is bytes that count.
CACHED_BYTES = 50_000_000

# Text bytes encoded together; larger batches repeat fewer words.
BATCH_BYTES = 8_000_000

# A byte that may belong to white space: ASCII space and control characters, and the lead
# bytes of the multi-byte space characters.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[:0x21] = True
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions of spaces that stand alone between two characters that are surely not white space."""
    space = np.flatnonzero(data == 0x20)
    space = space[(space > 2) & (space < len(data) - 1)]
    unsafe = _MAYBE_SPACE[data[space + 1]] | (data[space - 1] < 0x21)
    # The character before may itself be a two- or three-byte space.
    unsafe |= (data[space - 2] == 0xC2) | np.isin(data[space - 3], (0xE1, 0xE2, 0xE3))
    return space[~unsafe]


@lru_cache(maxsize=4)
def _load(path: str) -> tuple[Tokenizer, bool]:
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    first = settings.get("pre_tokenizer") or {}
    # Only this kind splits before a lone space whatever surrounds it.
    separable = (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first.get("add_prefix_space")
        and settings.get("normalizer") is None
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"])
    )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, separable


class PieceTable:
    """Token ids of distinct text pieces, kept by a worker between batches."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._newline = tokenizer.encode("\n", add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(0, np.int64)

    @property
    def nbytes(self) -> int:
        return self._pieces.nbytes + self.lengths.nbytes + self.ids.nbytes + self.begins.nbytes

    def rows(self, distinct: pa.Array) -> np.ndarray:
        """The table row of each piece, encoding those not seen before."""
        if self.nbytes > CACHED_BYTES:
            self._clear()
        known = pc.index_in(distinct, value_set=self._pieces)
        rows = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            rows[missing] = self._add(distinct.take(pa.array(missing)))
        return rows

    def _add(self, new: pa.Array) -> np.ndarray:
        texts = new.to_pylist()
        # Plain words encode alike with a line break between them, so many go in one call.
        plain = np.array([t[:1] == " " and t[1:].split() == [t[1:]] for t in texts], dtype=bool)
        if len(self._newline) != 1:
            plain[:] = False
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        words, ids, lengths = [texts[i] for i in order[: plain.sum()]], [], []
        joined = ["\n".join(words[i : i + 200]) + "\n" for i in range(0, len(words), 200)]
        for start in range(0, len(joined), 50):
            for encoding in self._tokenizer.encode_batch_fast(joined[start : start + 50], add_special_tokens=False):
                found = np.array(encoding.ids, np.uint32)
                breaks = np.flatnonzero(found == self._newline[0])
                lengths.append(np.diff(breaks, prepend=-1) - 1)
                ids.append(np.delete(found, breaks))
        for start in range(plain.sum(), len(texts), 1_000):
            some = [texts[i] for i in order[start : start + 1_000]]
            found = [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths.append(np.array([len(f) for f in found], np.int64))
            ids.extend(found)
        lengths = np.concatenate(lengths)
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        first = len(self._pieces)
        self._pieces = pa.concat_arrays([self._pieces, new.take(pa.array(order))])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.begins = np.concatenate([self.begins, begins])
        self.ids = np.concatenate([self.ids, *ids])
        rows = np.empty(len(texts), np.int64)
        rows[order] = first + np.arange(len(texts))
        return rows


@lru_cache(maxsize=4)
def _table(path: str) -> PieceTable:
    return PieceTable(_load(path)[0])


def _pieces(path: str, data: np.ndarray, bounds: np.ndarray) -> tuple[PieceTable, np.ndarray, np.ndarray]:
    """The worker's table, the table row of every piece in order, and each text's first piece."""
    edges = bounds
    if _load(path)[1]:
        edges = np.sort(np.concatenate([safe_cuts(data), bounds]), kind="stable")
    edges = edges[np.diff(edges, prepend=-1) > 0]
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
    ).dictionary_encode()
    table = _table(path)
    return table, table.rows(pieces.dictionary)[pieces.indices.to_numpy()], np.searchsorted(edges, bounds)


def token_lengths(texts: pa.Array, path: str) -> np.ndarray:
    """The number of tokens of each whole text; null counts as empty."""
    data, bounds = encoded(texts)
    if not len(data):
        return np.zeros(len(texts), np.int64)
    table, rows, firsts = _pieces(path, data, bounds)
    sums = np.concatenate([[0], np.cumsum(table.lengths[rows])])
    return np.diff(sums[firsts])


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' token ids in one array, and the offset at which each text's ids begin (one more at the end)."""
    data, bounds = encoded(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    table, rows, firsts = _pieces(path, data, bounds)
    lengths = table.lengths[rows]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    ids = table.ids[np.arange(ends[-1]) + np.repeat(table.begins[rows] - ends[:-1], lengths)]
    return ids, ends[firsts]
