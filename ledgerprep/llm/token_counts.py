"""Token counts of whole texts, for budgeting and length filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.llm.text_batches import map_texts
from ledgerprep.llm.tokenizing import BATCH_BYTES, token_lengths


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: list[str], limit: int = 1024, text: str = "text") -> DataFrame:
    """``keep`` columns with n_bytes, n_tokens and whether the text exceeds ``limit`` tokens.

    Tasks encode batches of about equal bytes and return lengths only. Counts are those of
    the tokenizers library for the whole text, without added special tokens. Null and empty
    texts have no bytes and no tokens. ``tokenizer_file`` must be readable on every executor.
    """
    measured = docs.select(*keep, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text))
    counted = map_texts(
        measured,
        text,
        [*keep, "n_bytes"],
        "n_tokens long",
        lambda texts: {"n_tokens": token_lengths(texts, tokenizer_file)},
        BATCH_BYTES,
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
