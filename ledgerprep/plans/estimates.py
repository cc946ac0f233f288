"""Approximate profiles and the currency imputation model over a ledger data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.operators import approx
from ledgerprep.operators.currency import imputation_accuracy, impute_currency
from ledgerprep.sources.tables import journal_lines, read_table


def approx_journals_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct journal numbers per business unit, as written."""
    return approx.approx_journals_by_unit(journal_lines(spark, data_dir))


def approx_distinct_currencies_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct currency codes per business unit, as written."""
    return approx.approx_distinct_currencies_by_unit(journal_lines(spark, data_dir))


def approx_amount_quantiles_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of finite line amounts per GL account."""
    return approx.approx_amount_quantiles_by_account(journal_lines(spark, data_dir))


def approx_frequent_header_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header labels making up at least 1% of all delivered columns, with their counts."""
    return approx.approx_frequent_header_labels(read_table(spark, data_dir, "extract_columns"))


def currency_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted currency codes for journal lines that lack one."""
    lines = journal_lines(spark, data_dir).select(
        "extract_id", "row_num", "business_unit", "gl_account_number", "source", "functional_currency_code"
    )
    units = read_table(spark, data_dir, "business_units")
    return impute_currency(lines, units).select(
        "extract_id",
        "row_num",
        "business_unit",
        "gl_account_number",
        "source",
        "predicted_code",
        F.col("confidence"),
        "model_level",
    )


def currency_imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the currency imputation model per back-off level."""
    lines = journal_lines(spark, data_dir).select(
        "extract_id", "row_num", "business_unit", "gl_account_number", "source", "functional_currency_code"
    )
    return imputation_accuracy(lines, read_table(spark, data_dir, "business_units"))
