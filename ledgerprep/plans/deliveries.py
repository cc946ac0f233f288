"""Queries over the journal as it stands after files were delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import audit, deliveries, unusual
from ledgerprep.sources.tables import journal_lines, read_table


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return journal_lines(spark, data_dir), read_table(spark, data_dir, "ledger_extracts")


def journal_totals_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total of each journal over the latest delivery of each file."""
    return audit.journal_totals(deliveries.counting_lines(*_tables(spark, data_dir)))


def account_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly opening balance, movement and closing balance of each GL account and currency."""
    return deliveries.account_rollforward(*_tables(spark, data_dir))


def imbalance_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each journal out of balance is so, as far as the deliveries explain it."""
    return deliveries.imbalance_causes(*_tables(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new values of every field that a re-delivered file changed."""
    return deliveries.redelivery_changes(*_tables(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str, factor: float = 100) -> DataFrame:
    """Lines whose amount is far outside what their account normally carries."""
    return unusual.unusual_amounts(*_tables(spark, data_dir), factor)


def journals_posted_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals entered twice under different numbers."""
    return deliveries.journals_posted_twice(*_tables(spark, data_dir))
