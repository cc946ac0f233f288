"""Token counts and token files against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerprep.config import new_run_dir
from ledgerprep.llm import tokenizing
from ledgerprep.llm.token_blocks import decode_blocks, encode_blocks, token_file_digest, write_token_files
from ledgerprep.llm.token_counts import count_tokens
from ledgerprep.llm.tokenizing import token_ids, token_lengths

# Made up for the test: pieces that meet in every order, odd white space and a special token's text.
PIECES = [*"ab1'., \n\t<|>", "  ", " ", "　", "é", "…", "<|endoftext|>", " 's", "don't", "\x1c", " ", "中", "😀", "\x85"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_texts():
    pick = random.Random(3)
    made = ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    return [None, "", " ", "word " * 50_000, "x" * 3_000, *made]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_whole_text_encoding(odd_texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, firsts = token_ids(pa.array(odd_texts), path)
    expected = Tokenizer.from_file(path).encode_batch([t or "" for t in odd_texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:], strict=False)] == [e.ids for e in expected]
    assert token_lengths(pa.array(odd_texts), path).tolist() == [len(e) for e in expected]


def test_texts_without_spaces_do_not_fill_the_memory(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_BYTES", 100_000)
    table = tokenizing._table(tokenizer_path)
    library = Tokenizer.from_file(tokenizer_path)
    for i in range(30):
        texts = [f"{i}x{j}" * 300 for j in range(20)]
        assert token_lengths(pa.array(texts), tokenizer_path).tolist() == [len(library.encode(t, add_special_tokens=False)) for t in texts]
        assert table.nbytes < 400_000


def test_counts(spark, odd_texts, tokenizer_path):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts[:200])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").drop("n_tokens")
    library = Tokenizer.from_file(tokenizer_path)
    got = {r.doc_id: r for r in count_tokens(docs, tokenizer_path, ["doc_id"]).collect()}
    assert len(got) == 200
    for i, text, _ in rows:
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 1024)
    assert count_tokens(docs.limit(0), tokenizer_path, ["doc_id"]).count() == 0


@pytest.mark.parametrize("high", [0, 1, 255, 50_256, 2**32 - 1])
@pytest.mark.parametrize("n", [1, 63, 64, 65, 4096])
def test_blocks_round_trip(n, high):
    random_ids = np.random.default_rng(n).integers(0, high + 1, n, dtype=np.uint64).astype(np.uint32)
    few_large = np.where(np.arange(n) % 97 == 5, high, 3).astype(np.uint32)
    for ids in (random_ids, few_large, np.full(n, high, np.uint32)):
        blocks = encode_blocks(np.concatenate([ids, ids[::-1]]), n)
        assert (decode_blocks(b"head" + b"".join(blocks), [4, 4 + len(blocks[0])]) == np.concatenate([ids, ids[::-1]])).all()


def test_files_round_trip_in_order(spark, odd_texts, tokenizer_path):
    texts = odd_texts[:1500]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    ordered = docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    files = write_token_files(ordered, new_run_dir(spark, "test_tokens"), tokenizer_path)
    library, start = Tokenizer.from_file(tokenizer_path), 0
    got = sorted(token_file_digest(files).collect())
    assert len(got) == len(texts)
    for row, text in zip(got, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_files_of_nothing_repeated_rows_and_null_ids(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    made = token_file_digest(write_token_files(docs, new_run_dir(spark, "test_tokens"), tokenizer_path)).collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in made) == [(-1, 1), (1, 3), (1, 3)]
    none = token_file_digest(write_token_files(docs.limit(0), new_run_dir(spark, "test_tokens"), tokenizer_path))
    assert none.count() == 0
