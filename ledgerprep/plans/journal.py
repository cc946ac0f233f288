"""Journal queries over a ledger data folder.

Each function takes a Spark session and the folder holding the stored tables and returns a
lazy DataFrame; nothing runs until the caller acts on it. They cover the row filters, the
missing-value rules, the date and number formats and the findings reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.functions.records import json_record
from ledgerprep.operators import audit, cancelling, formatting, missing, rows
from ledgerprep.operators.currency import fill_from_unit_currency, home_currency_mismatches
from ledgerprep.operators.dates import parse_dates, parse_dates_by_extract
from ledgerprep.sources.tables import journal_lines, read_table

# --- row filters -----------------------------------------------------------------------


def empty_rows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines with at least one non-blank journal field."""
    return rows.drop_empty_rows(journal_lines(spark, data_dir))


def flag_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every journal line plus ``is_empty_row``."""
    return rows.flag_empty_rows(journal_lines(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines whose default required fields are all filled in."""
    return rows.require_columns(journal_lines(spark, data_dir))


def missing_critical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines missing a critical field, naming the missing fields."""
    return audit.missing_critical_lines(journal_lines(spark, data_dir))


# --- missing-value rules ---------------------------------------------------------------


def derive_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, with a NULL period filled as ``yyyyMM`` from a readable effective date."""
    return missing.derive_period(journal_lines(spark, data_dir))


def cast_entry_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, with the entry date read as a date from ISO text only."""
    return missing.cast_entry_date(journal_lines(spark, data_dir))


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, with the amount as a double; text spelling no number becomes 0.0."""
    return missing.coerce_amount(journal_lines(spark, data_dir))


def fill_single_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line; when the table uses exactly one currency code, every line gets it."""
    return missing.fill_single_currency(journal_lines(spark, data_dir))


def flag_unmapped_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line; without a single currency code, NULL codes become ``CHECK_BU_MAPPING``."""
    return missing.flag_unmapped_currency(journal_lines(spark, data_dir))


def fiscal_year_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's fiscal year, a NULL one taken from the period or effective date."""
    return missing.fill_fiscal_year(journal_lines(spark, data_dir)).select("extract_id", "row_num", "fiscal_year")


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, with NULL source and preparer set to ``Unknown``."""
    return missing.fill_unknown(journal_lines(spark, data_dir))


def handled_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All missing-value rules over the journal as delivered."""
    return missing.handle_missing(journal_lines(spark, data_dir))


# --- dates and numbers -----------------------------------------------------------------


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective date text and the date read from it."""
    lines = journal_lines(spark, data_dir).select("extract_id", "row_num", "effective_date")
    return parse_dates(lines, "effective_date", "parsed_date")


def format_float_plain(spark: SparkSession, data_dir: str, precision: int = 2) -> DataFrame:
    """Every line, with the amount written with ``precision`` decimals and no separators."""
    return formatting.format_float_plain(journal_lines(spark, data_dir), ["functional_amount"], precision)


def format_float_grouped(spark: SparkSession, data_dir: str, precision: int = 2) -> DataFrame:
    """Every line, with the amount written with ``precision`` decimals and thousands separators."""
    return formatting.format_float_grouped(journal_lines(spark, data_dir), ["functional_amount"], precision)


def format_int_padded(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Every line, with the line number truncated to an integer and zero-padded to ``width``."""
    return formatting.format_int_padded(journal_lines(spark, data_dir), ["je_line_number"], width)


def format_int_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, with the coerced amount written as plain double text (``42.0``)."""
    return formatting.format_int_plain(journal_lines(spark, data_dir), ["functional_amount"])


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every journal line as one JSON object keyed by column name."""
    lines = journal_lines(spark, data_dir)
    return lines.select("extract_id", "row_num", json_record(lines).alias("record"))


# --- findings --------------------------------------------------------------------------


def critical_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the critical fields, and an absent fiscal-year column if so."""
    return audit.critical_field_report(journal_lines(spark, data_dir))


def critical_field_report_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the critical fields within each extract."""
    return audit.critical_field_report_by_extract(journal_lines(spark, data_dir))


def distinct_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct currency codes used in the journal, compared exactly."""
    return audit.distinct_currencies(journal_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs left per column after the missing-value rules."""
    return audit.null_profile(handled_missing(spark, data_dir))


def null_profile_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per journal field within each extract, before any fill."""
    return audit.null_profile_by_extract(journal_lines(spark, data_dir))


def journal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact amount total of every journal number (NULL number is one journal)."""
    return audit.journal_totals(journal_lines(spark, data_dir))


def journal_totals_by_keys(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("business_unit", "fiscal_year", "je_number")
) -> DataFrame:
    """Exact totals and line counts by business unit, fiscal year and journal number."""
    return audit.journal_totals(journal_lines(spark, data_dir), keys, with_count=True)


def imbalanced_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every journal whose lines do not net to zero exactly, or cannot be summed."""
    return audit.imbalanced_journals(journal_lines(spark, data_dir))


def imbalanced_journals_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals out of balance within each extract."""
    return audit.imbalanced_journals(journal_lines(spark, data_dir), ("extract_id", "je_number"))


def imbalance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many journals are out of balance."""
    return audit.imbalance_count(journal_lines(spark, data_dir))


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, kept, flagged empty and passing the required-field check."""
    return audit.row_count_audit(journal_lines(spark, data_dir))


def row_count_audit_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row count audit for each extract."""
    return audit.row_count_audit_by_extract(journal_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded more than once, with their number of copies."""
    return audit.duplicate_line_report(journal_lines(spark, data_dir))


def zeroed_amount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose amount text is present but spells no number."""
    return audit.zeroed_amount_report(journal_lines(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose effective date text is present but unreadable."""
    return audit.date_parse_failures(journal_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lines failing validation, with every reason (nothing written)."""
    return audit.quarantine_bad_lines(journal_lines(spark, data_dir))


def unit_currency_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business units whose lines carry two or more currency codes."""
    return audit.unit_currency_conflicts(journal_lines(spark, data_dir))


def unit_currency_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL currency codes from the business unit's home currency."""
    lines = journal_lines(spark, data_dir).select("extract_id", "row_num", "business_unit", "functional_currency_code")
    units = read_table(spark, data_dir, "business_units")
    return fill_from_unit_currency(lines, units)


def unit_home_currency_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose currency differs from their business unit's home currency, per unit."""
    lines = journal_lines(spark, data_dir).select("business_unit", "functional_currency_code")
    return home_currency_mismatches(lines, read_table(spark, data_dir, "business_units"))


def late_line_report(spark: SparkSession, data_dir: str, min_lag_days: int = 60) -> DataFrame:
    """Lines received two months or more after their effective date."""
    return audit.late_lines(journal_lines(spark, data_dir), min_lag_days)


def effective_dates_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective dates read in the day and month order that the rest of their extract shows."""
    return parse_dates_by_extract(journal_lines(spark, data_dir).select("extract_id", "row_num", "effective_date"))


def cancelling_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals out of balance that cancel each other out within a file."""
    return cancelling.cancelling_journals(journal_lines(spark, data_dir))


def account_number_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing GL account numbers filled from other lines with the same account name."""
    lines = journal_lines(spark, data_dir).select("extract_id", "row_num", "gl_account_name", "gl_account_number")
    return missing.fill_account_number(lines)
