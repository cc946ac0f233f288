"""Source mixing, the language model, web archives and the whole pipeline."""

from __future__ import annotations

import collections
import gzip
import hashlib
import math
import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerprep.config import new_run_dir
from ledgerprep.llm import mixing, ngram_trie, warc


def test_mix_reaches_target_shares(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "repeat('x', 50) text", "case when id % 4 > 0 then 'big' when id % 8 = 0 then 'small' end source", "1 copies")
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0, "absent": 5.0})
    assert mixed.columns == docs.columns
    counts = {r.source: (r.n, r.d) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert counts[None] == (2500, 2500)  # no target: passed through once
    for source, rate, size in (("big", 8750 / 15_000, 15_000), ("small", 3.5, 2500)):
        n, distinct = counts[source]
        assert abs(n - rate * size) < 5 * math.sqrt(rate * size)
        assert abs(distinct - (1 - math.exp(-rate)) * size) < 5 * math.sqrt(size)
    again = mixing.mix_sources(docs.repartition(7), {"big": 1.0, "small": 1.0, "absent": 5.0})
    assert again.groupBy("doc_id").count().exceptAll(mixed.groupBy("doc_id").count()).isEmpty()


def test_mix_poisson_counts_for_small_and_large_rates(spark):
    rows = spark.createDataFrame([(0.0,), (0.3,), (2.5,), (900.0,)], "rate double").withColumn("steps", mixing._poisson_steps(F.col("rate")))
    for rate, steps in rows.collect():
        if rate == 0:
            assert steps == [2.0]
            continue
        total, log_p = 0.0, -rate
        for k, step in enumerate(steps):
            log_p += math.log(rate / k) if k else 0
            total += math.exp(log_p)
            assert abs(step - total) < 1e-9
        assert abs(total - 1) < 1e-9


def test_mix_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "a"), (1, "", "a"), (2, "long " * 9000, None), (2, "long " * 9000, None)], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, {"a": 1.0}).count() == 4
    assert mixing.mix_sources(docs.limit(0), {"a": 1.0}).count() == 0
    assert mixing.mix_sources(docs, {}).count() == 4
    with_map = docs.withColumn("extra", F.create_map(F.lit("k"), "doc_id"))
    assert mixing.mix_sources(with_map, {"a": 1.0}).columns == with_map.columns
    assert mixing.mix_sources(with_map, {"a": 1.0}).count() == 4


@pytest.mark.parametrize("file_tokens", [1 << 21, 100])
def test_language_model_scores(spark, monkeypatch, file_tokens):
    """Small files divide the successors of frequent words and pairs, which must change nothing."""
    monkeypatch.setattr(ngram_trie, "FILE_TOKENS", file_tokens)
    pick = random.Random(9)
    words = [f"w{i}" for i in range(30)]
    follows = {w: pick.sample(words, 3) for w in words}
    texts = []
    for _ in range(300):
        text = [pick.choice(words)]
        while len(text) < 40:
            text.append(pick.choice(follows[text[-1]]))
        texts.append(" ".join(text))
    texts[:40] = ["w1 w2 " * 20 + t for t in texts[:40]]
    texts += [None, "", "W1  w2\tunseen", "中 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    train = docs.where("doc_id < 250")
    trie = ngram_trie.build(train, new_run_dir(spark, "test_model"))
    got = {r.doc_id: r for r in ngram_trie.score_texts(docs, trie, ["doc_id"]).collect()}

    split = [[*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")), None] for t in texts]
    seen = collections.Counter(w for t in split[:250] for w in t)
    grams = collections.Counter(t[i : i + n] for t in map(tuple, split[:250]) for n in (2, 3) for i in range(len(t) - n + 1))
    total, distinct = collections.Counter(), collections.Counter()
    for gram, n in grams.items():
        total[gram[:-1]] += n
        distinct[gram[:-1]] += 1
    base = lambda w: (seen[w] + 0.1) / (trie.tokens + 0.1 * (len(seen) + 1))
    assert trie.tokens == sum(seen.values()) and trie.vocabulary == len(seen)
    for i, tokens in enumerate(split):
        row = got[i]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in seen for w in tokens))
        assert row.base_score == pytest.approx(sum(math.log10(base(w)) for w in tokens))
        exact = 0.0
        for j, word in enumerate(tokens):
            p = base(word)
            for before in (tuple(tokens[j - n : j]) for n in (1, 2) if n <= j):
                if before in total:
                    p = (max(grams[*before, word] - 0.5, 0) + 0.5 * distinct[before] * p) / total[before]
            exact += math.log10(p)
        assert abs(row.score - exact) <= len(tokens) / 48 + 1e-6  # half a quantisation step a token
    assert sum(got[i].score for i in range(250, 300)) > sum(got[i].base_score for i in range(250, 300)) + 500


def test_language_model_knows_pairs_seen_once(spark):
    docs = spark.createDataFrame([(1, "red fox blue hen"), (2, "red blue"), (3, "red fox")], "doc_id long, text string")
    trie = ngram_trie.build(docs.where("doc_id = 1"), new_run_dir(spark, "test_model"))
    got = {r.doc_id: r.score - r.base_score for r in ngram_trie.score_texts(docs, trie, ["doc_id"]).collect()}
    assert got[1] > 1 and got[3] > got[2] + 0.3


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    trie = ngram_trie.build(docs.limit(0), new_run_dir(spark, "test_model"))
    assert {r.doc_id: r.n_known for r in ngram_trie.score_texts(docs, trie, ["doc_id"]).collect()} == {1: 0, 2: 0}


# Pages made up for the test; one payload looks like the start of another record.
LONG = "<p>é " * 50
PAGES = [(5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, None, LONG), (4, "x\r\nWARC-Type: no", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "\r\n\r\nWARC/1.1\r\n" * 20)]


def test_archive_round_trip_and_pushdown(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = new_run_dir(spark, "test_warc")
    warc.write_warc(warc.with_revisits(pages, "page_id", "html"), folder, "page_id", "url", "html", compression="none")
    got = {r.record_id: r for r in warc.read_warc(spark, folder).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        row, payload = got[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:3>") if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    headers = warc.read_warc(spark, folder, "record_id string, record_type string, target_uri string, payload_bytes long")
    some = headers.where("record_type = 'revisit' and target_uri like 'http://a/%'")
    assert [r.record_id for r in some.collect()] == ["<urn:page:5>"]
    assert "payload_digest" not in some.columns

    for i, (name, _) in enumerate(warc.files_in(folder)):
        with open(warc.resolve(name)[1], "rb") as source, gzip.open(tmp_path / f"{i}.warc.gz", "wb") as target:
            shutil.copyfileobj(source, target)
    assert warc.read_warc(spark, str(tmp_path)).count() == len(PAGES)


def test_archive_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_run_dir(spark, "test_warc")
    warc.write_warc(warc.with_revisits(pages, "page_id", "html"), folder, "page_id", "url", "html")
    assert warc.read_warc(spark, folder).count() == 0


def test_pipeline_keeps_columns_and_whole_rows(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, sf_tiny)
        assert made.columns == docs.columns, name
        folder = new_run_dir(spark, "test_stage")
        made.write.parquet(folder)
        docs = spark.read.parquet(folder)
        assert 0.4 * before < docs.count() < 1.6 * before
    written = corpus_pipeline.STAGES[-1][1](spark, docs, sf_tiny)
    assert written.count() == docs.count()


@pytest.mark.parametrize("stage", range(5))
def test_stages_accept_odd_rows(spark, sf_tiny, stage):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(None, None, None, None, None), (1, "", "en", "src0", 0), (1, "", "en", "src0", 0), (2, "word " * 40_000, "en", None, 200_000)]
    docs = spark.createDataFrame(rows, columns)
    assert corpus_pipeline.STAGES[stage][1](spark, docs, sf_tiny).count() >= 2
    assert corpus_pipeline.STAGES[stage][1](spark, docs.limit(0), sf_tiny).count() == 0
