"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns
of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.config import new_run_dir
from ledgerprep.llm import decontamination, mixing, simhash, token_blocks, toxicity
from ledgerprep.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from ledgerprep.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model trained on the labelled ones scores as toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents to the sources' target shares, in shuffled order."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the shuffled order; returns what each document's ids are in them."""
    files = token_blocks.write_token_files(docs, new_run_dir(spark, "corpus_tokens"), tokenizer_file())
    return token_blocks.token_file_digest(files)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_target),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        made = stage(spark, docs, sf_dir)
        made.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{name}")
    return docs
