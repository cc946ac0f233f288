"""Readers for the stored Parquet tables of a ledger data folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the data folder. Reads are
lazy, so filters and column selections of later operators reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.schema import JOURNAL_COLUMNS

TABLES = (
    "journal_lines",
    "ledger_extracts",
    "extract_columns",
    "extract_text",
    "business_units",
    "account_catalog",
    "catalog_requests",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of a data folder, read lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def journal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered journal lines, columns in journal order."""
    stored = read_table(spark, data_dir, "journal_lines")
    # Keep journal order; a field the stored table lacks stays absent, so rules that need it
    # skip and reports can say it is missing.
    return stored.select(*[c for c in JOURNAL_COLUMNS if c in stored.columns])
