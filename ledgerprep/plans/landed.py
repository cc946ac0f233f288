"""Queries over landed extracts that arrive as raw CSV text (``extract_text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.sources.csv_text import csv_fields, load_journal_records
from ledgerprep.sources.tables import read_table


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_text").select("extract_id", "line_no", "line")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record split into named text fields, one row per record and column."""
    return csv_fields(_text(spark, data_dir))


def landed_journal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed extracts parsed and mapped onto the journal columns (nothing written)."""
    return load_journal_records(_text(spark, data_dir))
