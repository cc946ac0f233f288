"""Data-quality findings returned as ordinary tables.

Every report is one aggregate over the journal (or one per extract), so a report costs one
scan however many columns it covers. Counts unpivot into long ``(column, count)`` rows with
an ``explode`` of a fixed-size array: a per-row projection, not a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.amounts import amount_value, coerced_amount, exact_total, is_zeroed_amount, money
from ledgerprep.functions.dates import parse_mixed_date
from ledgerprep.functions.text import blank, clean_label, qcol
from ledgerprep.operators.rows import any_null, drop_empty_rows, empty_row, missing_columns, required_present
from ledgerprep.schema import CRITICAL_FIELDS, JOURNAL_FIELDS, REQUIRED_FIELDS


def _unpivot_counts(agg: DataFrame, keys: Sequence[str], names: Sequence[str], value: str) -> DataFrame:
    """Turn one count column per name into rows ``(*keys, column_name, value)``."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias(value)) for i, n in enumerate(names)])
    return agg.select(*keys, F.inline(pairs))


# --- critical fields -------------------------------------------------------------------

def critical_field_report(df: DataFrame, fields: Sequence[str] = CRITICAL_FIELDS) -> DataFrame:
    """NULL counts of the critical fields that have any, plus an absent Fiscal Year column.

    Columns: ``column_name``, ``issue`` (``null`` or ``column_absent``), ``n_rows``.
    """
    present = [f for f in fields if f in df.columns]
    aggs = [F.count_if(qcol(f).isNull()).alias(f"_n{i}") for i, f in enumerate(present)]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    nulls = (
        _unpivot_counts(agg, [], present, "n_rows")
        .where(F.col("n_rows") > 0)
        .select("column_name", F.lit("null").alias("issue"), "n_rows")
    )
    if "fiscal_year" in df.columns:
        return nulls
    absent = agg.select(
        F.lit("fiscal_year").alias("column_name"), F.lit("column_absent").alias("issue"), F.col("_rows").alias("n_rows")
    )
    return nulls.unionByName(absent)


def critical_field_report_by_extract(df: DataFrame, fields: Sequence[str] = CRITICAL_FIELDS) -> DataFrame:
    """Per extract and critical field with NULLs: ``extract_id, column_name, n_rows``."""
    present = [f for f in fields if f in df.columns]
    agg = df.groupBy("extract_id").agg(*[F.count_if(qcol(f).isNull()).alias(f"_n{i}") for i, f in enumerate(present)])
    return _unpivot_counts(agg, ["extract_id"], present, "n_rows").where(F.col("n_rows") > 0)


def missing_critical_lines(df: DataFrame) -> DataFrame:
    """Lines missing a critical field: ``extract_id, row_num, missing_columns``."""
    return df.where(any_null(df)).select("extract_id", "row_num", missing_columns(df).alias("missing_columns"))


# --- null profiles ---------------------------------------------------------------------

def null_counts(df: DataFrame) -> DataFrame:
    """NULL count of every column plus the row count, as long rows
    ``column_name, null_count, n_rows`` (zero counts included), from one aggregate.

    Both :func:`null_profile` and :func:`critical_report_from_counts` can be derived from
    this small table, so a job that writes both scans its table once.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(qcol(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, n in enumerate(df.columns)])
    return agg.select(F.inline(pairs), "n_rows")


def null_profile_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`null_profile` from :func:`null_counts`."""
    return counts.where(F.col("null_count") > 0).select("column_name", "null_count")


def critical_report_from_counts(
    counts: DataFrame, columns: Sequence[str], fields: Sequence[str] = CRITICAL_FIELDS
) -> DataFrame:
    """:func:`critical_field_report` from :func:`null_counts` of a table with ``columns``."""
    present = [f for f in fields if f in columns]
    nulls = counts.where(F.col("column_name").isin(*present) & (F.col("null_count") > 0)).select(
        "column_name", F.lit("null").alias("issue"), F.col("null_count").alias("n_rows")
    )
    if "fiscal_year" in columns:
        return nulls
    absent = counts.limit(1).select(
        F.lit("fiscal_year").alias("column_name"), F.lit("column_absent").alias("issue"), F.col("n_rows")
    )
    return nulls.unionByName(absent)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, in table order, omitting columns without NULLs."""
    agg = df.agg(*[F.count_if(qcol(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    return _unpivot_counts(agg, [], df.columns, "null_count").where(F.col("null_count") > 0)


def null_profile_by_extract(df: DataFrame, fields: Sequence[str] = JOURNAL_FIELDS) -> DataFrame:
    """Per extract and journal field with NULLs: ``extract_id, column_name, null_count, n_rows``."""
    present = [f for f in fields if f in df.columns]
    agg = df.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(qcol(f).isNull()).alias(f"_n{i}") for i, f in enumerate(present)],
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, n in enumerate(present)])
    return (
        agg.select("extract_id", "n_rows", F.inline(pairs))
        .where(F.col("null_count") > 0)
        .select("extract_id", "column_name", "null_count", "n_rows")
    )


# --- currencies ------------------------------------------------------------------------

def distinct_currencies(df: DataFrame, column: str = "functional_currency_code") -> DataFrame:
    """Distinct non-NULL codes, compared exactly: ``currency_code``."""
    return df.select(qcol(column).alias("currency_code")).where(F.col("currency_code").isNotNull()).distinct()


def unit_currency_conflicts(df: DataFrame) -> DataFrame:
    """Business units whose lines carry two or more distinct currency codes.

    Columns: ``business_unit, n_codes, codes`` (sorted by code point), ``n_lines``. The set of
    codes per unit is built with a partial aggregate, so a unit holding most of the lines
    still ships only its few distinct codes per task.
    """
    coded = df.where(F.col("business_unit").isNotNull() & F.col("functional_currency_code").isNotNull())
    return (
        coded.groupBy("business_unit")
        .agg(F.array_sort(F.collect_set("functional_currency_code")).alias("codes"), F.count(F.lit(1)).alias("n_lines"))
        .select("business_unit", F.size("codes").cast("bigint").alias("n_codes"), "codes", "n_lines")
        .where(F.col("n_codes") >= 2)
    )


# --- balances --------------------------------------------------------------------------

def line_money(df: DataFrame, column: str = "functional_amount") -> Column:
    """Each line's amount as exact money: the coerced double rounded to cents."""
    return money(coerced_amount(qcol(column)))


def journal_totals(df: DataFrame, keys: Sequence[str] = ("je_number",), with_count: bool = False) -> DataFrame:
    """Exact per-journal sums as ``total_amount decimal(18,2)``.

    Keys compare exactly and NULL is a key of its own. Partial sums are computed per task
    before the shuffle, so a journal holding a large share of all lines (a year-end
    allocation) costs one row per task, not one row per line.
    """
    aggs = [exact_total(F.col("_money")).alias("total_amount")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_lines"))
    return (
        df.select(*[qcol(k) for k in keys], line_money(df).alias("_money"))
        .groupBy(*keys)
        .agg(*aggs)
    )


def out_of_balance(totals: DataFrame) -> DataFrame:
    """Totals that are not zero, or NULL because a line could not be summed."""
    return totals.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.lit(0)))


def imbalanced_journals(df: DataFrame, keys: Sequence[str] = ("je_number",)) -> DataFrame:
    """Journals whose lines do not net to zero exactly; all of them, not a sample."""
    return out_of_balance(journal_totals(df, keys))


def imbalance_count(df: DataFrame, keys: Sequence[str] = ("je_number",)) -> DataFrame:
    """One row, ``n_journals``: how many journals are out of balance."""
    return imbalanced_journals(df, keys).agg(F.count(F.lit(1)).alias("n_journals"))


# --- row counts ------------------------------------------------------------------------

def _row_counts(df: DataFrame, required: Sequence[str]) -> list[Column]:
    empty = empty_row(df)
    return [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~empty).alias("rows_kept"),
        F.count_if(empty).alias("rows_flagged"),
        F.count_if(required_present(df, required)).alias("rows_strict"),
    ]


def row_count_audit(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows in, kept after dropping empty rows, flagged empty, and passing the strict check,
    all from one scan."""
    return df.agg(*_row_counts(df, required))


def row_count_audit_by_extract(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """:func:`row_count_audit` per extract."""
    return df.groupBy("extract_id").agg(*_row_counts(df, required))


# --- line-level findings ---------------------------------------------------------------

def duplicate_line_report(df: DataFrame) -> DataFrame:
    """Lines loaded more than once: ``extract_id, row_num, n_copies``.

    A line's identity is its extract and row number; the table guarantees that lines equal in
    those two are copies in every column, so only two longs per line are shuffled instead of
    whole lines with their long descriptions.
    """
    return (
        df.groupBy("extract_id", "row_num")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def zeroed_amount_report(df: DataFrame) -> DataFrame:
    """Lines whose amount text was present but not a number, so cleaning set it to 0.0."""
    return df.where(is_zeroed_amount(F.col("functional_amount"))).select(
        "extract_id", "row_num", "je_number", "functional_amount"
    )


def unreadable_date(c: Column) -> Column:
    """True when the text is not blank yet no date can be read from it."""
    return ~blank(c) & parse_mixed_date(c).isNull()


def date_parse_failures(df: DataFrame) -> DataFrame:
    """Lines whose effective date text is present but cannot be read as a date."""
    return df.where(unreadable_date(F.col("effective_date"))).select("extract_id", "row_num", "effective_date")


def _bad_amount(c: Column) -> Column:
    value = amount_value(c)
    return is_zeroed_amount(c) | F.coalesce(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(False))


def with_quarantine_reasons(df: DataFrame) -> DataFrame:
    """Non-empty lines with ``reasons``: every validation they fail, in a fixed order.

    ``missing_critical`` (a critical field is NULL), ``bad_amount`` (amount text that is not a
    number, or NaN or infinite) and ``bad_date`` (unreadable effective date).
    """
    kept = drop_empty_rows(df)
    missing = F.lit(False)
    for f in CRITICAL_FIELDS:
        missing = missing | qcol(f).isNull()
    reasons = F.array(
        F.when(missing, F.lit("missing_critical")),
        F.when(_bad_amount(F.col("functional_amount")), F.lit("bad_amount")),
        F.when(unreadable_date(F.col("effective_date")), F.lit("bad_date")),
    )
    return kept.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def quarantine_bad_lines(df: DataFrame) -> DataFrame:
    """Quarantined lines: ``extract_id, row_num, reasons``."""
    return with_quarantine_reasons(df).where(F.size("reasons") > 0).select("extract_id", "row_num", "reasons")


def account_name_variants(df: DataFrame) -> DataFrame:
    """Per GL account number, the distinct cleaned account names it carries.

    Columns: ``gl_account_number, n_names, names`` (sorted by code point; empty when every
    name is NULL).
    """
    return (
        df.where(F.col("gl_account_number").isNotNull())
        .groupBy("gl_account_number")
        .agg(F.array_sort(F.collect_set(clean_label(F.col("gl_account_name")))).alias("names"))
        .select("gl_account_number", F.size("names").cast("bigint").alias("n_names"), "names")
    )


def late_lines(df: DataFrame, min_lag_days: int = 60) -> DataFrame:
    """Lines received at least ``min_lag_days`` after their effective date.

    Columns: ``extract_id, row_num, je_number, effective_date`` (as read), ``received_day``
    (UTC) and ``lag_days``. Lines whose effective date cannot be read are not judged.
    """
    effective = parse_mixed_date(F.col("effective_date"))
    received = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / F.lit(86400)).cast("int"))
    lagged = df.select(
        "extract_id",
        "row_num",
        "je_number",
        effective.alias("effective_date"),
        received.alias("received_day"),
    ).withColumn("lag_days", F.datediff("received_day", "effective_date"))
    return lagged.where(F.col("lag_days") >= min_lag_days)
