"""The operators bound to the stored tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.config import new_run_dir
from ledgerprep.llm import (
    decision_list,
    decontamination,
    filter_audit,
    lexical_search,
    line_dedup,
    mixing,
    ngram_trie,
    resampling,
    simhash,
    token_blocks,
    token_counts,
    toxicity,
    warc,
)
from ledgerprep.llm.labelled import fold
from ledgerprep.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"

# The largest source at four parts, the others at one.
SOURCE_WEIGHTS = {"src0": 4.0} | {f"src{i}": 1.0 for i in range(1, 20)}


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and describe each record's payload."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    folder = new_run_dir(spark, "web_archive")
    warc.write_warc(warc.with_revisits(pages, "page_id", "html"), folder, "page_id", "url", "html")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = warc.read_warc(spark, folder)
    stored = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out fifth."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.fit(docs, labels.where(fold("doc_id", 5) != 0))
    scored = toxicity.score(docs, model, ["doc_id"])
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw documents that look like those labelled good, as many as the labels' good share suggests."""
    labels = read_table(spark, sf_dir, "labels")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resampling.resample(read_table(spark, sf_dir, "documents"), labels, share)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, word for word or with other numbers and names."""
    return decontamination.find_benchmark_items(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document under a language model of the documents outside a held-out tenth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    trie = ngram_trie.build(docs.where(fold("doc_id", 10) != 0), new_run_dir(spark, "language_model"))
    scored = ngram_trie.score_texts(docs, trie, ["doc_id"])
    return scored.select(
        "doc_id",
        (fold("doc_id", 10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(trie.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources have their target share of text."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file(), ["doc_id"])


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by learned rules over its text statistics."""
    return decision_list.judge_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids in doc_id order, read them back, and describe each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = token_blocks.write_token_files(ordered, new_run_dir(spark, "token_files"), tokenizer_file())
    return token_blocks.token_file_digest(files)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by the terms they share."""
    return lexical_search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when lines that several documents hold stay in the first only."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
