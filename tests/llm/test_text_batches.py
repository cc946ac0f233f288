"""Word spans and hashes against Python's own regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerprep.llm.elias_fano import EliasFano
from ledgerprep.llm.text_batches import byte_slices, encoded, span_hashes, word_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aB é中\t\n\x0b \x00.", max_size=30)), max_size=8)


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_words_and_hashes(texts):
    data, bounds = encoded(pa.array(texts, pa.string()))
    starts, ends, firsts = word_spans(data, bounds)
    words = [bytes(data[a:b]).decode() for a, b in zip(starts, ends, strict=True)]
    hashes = span_hashes(data, starts, ends)
    for i, text in enumerate(texts):
        assert words[firsts[i] : firsts[i + 1]] == WORD.findall(text or "")
    assert len(set(hashes.tolist())) == len(set(words))
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words))


def test_slices_keep_every_row_and_whole_texts():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 500, "", "c" * 95, "d" * 10]})
    slices = list(byte_slices(iter([batch]), "text", 100))
    assert [s.num_rows for s in slices] == [2, 1, 2, 1]
    assert pa.Table.from_batches(slices).column("text").to_pylist() == batch.column("text").to_pylist()


@given(st.lists(st.integers(0, 2**45), max_size=200), st.lists(st.integers(0, 2**46), max_size=50))
@settings(max_examples=200, deadline=None)
def test_elias_fano_access_and_successor(values, targets):
    values = np.sort(np.array(values, np.int64))
    sequence = EliasFano(EliasFano.encode(values))
    assert (sequence.at(np.arange(len(values))) == values).all()
    targets = np.concatenate([np.array(targets, np.int64), values, values + 1])
    place, equal = sequence.successor(targets)
    assert (place == np.searchsorted(values, targets)).all()
    assert (equal == np.isin(targets, values)).all()
