"""Missing-value rules for journal lines.

Each rule is a pure ``DataFrame -> DataFrame`` step that keeps the row count and the column
order; :func:`handle_missing` chains them in their business order. Rules whose columns are
absent leave the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprep.functions.amounts import coerced_amount
from ledgerprep.functions.dates import iso_date, parse_mixed_date
from ledgerprep.functions.text import clean_label, qcol, strip_whitespace
from ledgerprep.operators.dates import fill_period_from_effective, normalise_date_columns
from ledgerprep.operators.rows import drop_empty_rows
from ledgerprep.schema import CHECK_BU_MAPPING, UNKNOWN


def _is_date(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.DateType)


def derive_period(df: DataFrame, period: str = "period", effective: str = "effective_date") -> DataFrame:
    """Fill a NULL period from the effective date's year and month.

    A text period gets ``yyyyMM``; a date period gets the first day of that month. Only NULL
    is filled: blank text stays. A NULL period whose effective date cannot be read stays NULL.
    """
    if period not in df.columns or effective not in df.columns:
        return df
    eff = qcol(effective) if _is_date(df, effective) else parse_mixed_date(qcol(effective))
    if _is_date(df, period):
        fill = F.trunc(eff, "month")
    else:
        fill = F.date_format(eff, "yyyyMM")
    return df.withColumn(period, F.coalesce(qcol(period), fill))


def cast_entry_date(df: DataFrame, column: str = "entry_date") -> DataFrame:
    """Turn the entry date into a date, accepting ISO ``yyyy-M-d`` text only."""
    if column not in df.columns or _is_date(df, column):
        return df
    return df.withColumn(column, iso_date(qcol(column)))


def coerce_amount(df: DataFrame, column: str = "functional_amount") -> DataFrame:
    """Amount text to double; NULL, empty and malformed amounts become 0.0."""
    if column not in df.columns:
        return df
    return df.withColumn(column, coerced_amount(qcol(column)))


def single_code(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the table's only non-NULL code, or NULL with zero or several codes.

    Exactly one distinct code exists when the smallest and largest codes are equal. The
    aggregate runs once per query with a partial step per task, so one tiny row per task
    crosses the network, and the result is a constant in the main plan: no join.
    """
    code = qcol(column)
    return df.select(F.when(F.min(code) == F.max(code), F.min(code)).alias("code")).scalar()


def fill_fiscal_year(df: DataFrame) -> DataFrame:
    """A NULL fiscal year becomes the year of the period or, where that is no date, of the
    effective date. Fiscal years are taken to be calendar years; other values are kept."""
    day = F.coalesce(parse_mixed_date(F.col("period")), parse_mixed_date(F.col("effective_date")))
    year = F.lpad(F.year(day).cast("string"), 4, "0")
    return df.withColumn("fiscal_year", F.coalesce(F.col("fiscal_year"), year))


def _with_currency_rule(
    df: DataFrame, column: str, single: bool, unmapped: bool, unit: str, judged_over: DataFrame | None = None
) -> DataFrame:
    if column not in df.columns:
        return df
    only = single_code(df if judged_over is None else judged_over, column)
    code = qcol(column)
    flag = unmapped and unit in df.columns
    # Each branch references the subquery once, so it runs once.
    if single and flag:
        result = F.coalesce(only, code, F.lit(CHECK_BU_MAPPING))
    elif single:
        result = F.coalesce(only, code)
    elif flag:
        result = F.coalesce(code, F.when(only.isNull(), F.lit(CHECK_BU_MAPPING)))
    else:
        return df
    return df.withColumn(column, result)


def fill_single_currency(df: DataFrame, column: str = "functional_currency_code") -> DataFrame:
    """When the whole table has exactly one distinct non-NULL code, every row gets it."""
    return _with_currency_rule(df, column, single=True, unmapped=False, unit="business_unit")


def flag_unmapped_currency(
    df: DataFrame, column: str = "functional_currency_code", unit: str = "business_unit"
) -> DataFrame:
    """With zero or several codes, a NULL code becomes ``CHECK_BU_MAPPING``, provided the
    table has a business unit column to map from later."""
    return _with_currency_rule(df, column, single=False, unmapped=True, unit=unit)


def fill_currency(
    df: DataFrame,
    column: str = "functional_currency_code",
    unit: str = "business_unit",
    judged_over: DataFrame | None = None,
) -> DataFrame:
    """The whole-table currency rule: single code fills all, else NULLs are flagged.

    ``judged_over`` names the rows whose codes decide, where they are not those of ``df``.
    """
    return _with_currency_rule(df, column, single=True, unmapped=True, unit=unit, judged_over=judged_over)


def fill_unknown(df: DataFrame, columns: tuple[str, ...] = ("source", "preparer_id")) -> DataFrame:
    """NULL source and preparer become ``Unknown``; blank text is kept."""
    fills = {c: F.coalesce(qcol(c), F.lit(UNKNOWN)) for c in columns if c in df.columns}
    return df.withColumns(fills) if fills else df


def handle_missing(df: DataFrame) -> DataFrame:
    """All missing-value rules in business order; row count and column order are kept.

    Period is derived, the entry date cast, the amount coerced, the whole-table currency rule
    applied and unknown sources and preparers filled. The result is idempotent.
    """
    return (
        df.transform(derive_period)
        .transform(cast_entry_date)
        .transform(coerce_amount)
        .transform(fill_currency)
        .transform(fill_unknown)
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Per-line cleaning before the whole-table currency rule and display formatting.

    Empty rows go first, so fills cannot make them look filled; then dates are parsed, a
    missing period takes the effective month, amounts are coerced, and missing sources and
    preparers become ``Unknown``.
    """
    return (
        lines.transform(drop_empty_rows)
        .transform(normalise_date_columns)
        .transform(fill_period_from_effective)
        .transform(coerce_amount)
        .transform(fill_unknown)
    )


def fill_account_number(lines: DataFrame) -> DataFrame:
    """Fill NULL account numbers with the number most lines of the same account name have.

    Names are compared after label cleaning, numbers without surrounding spaces; copies of a
    line count once and ties go to the smaller number. Numbers that are present, blank ones
    included, stay. Every row is kept.
    """
    name = strip_whitespace(clean_label(qcol("gl_account_name")))
    known = lines.select("extract_id", "row_num", name.alias("_name"), F.trim("gl_account_number").alias("_number"))
    known = known.where("_name <> '' and _number <> ''").dropDuplicates(["extract_id", "row_num"])
    counts = known.groupBy("_name", "_number").agg(F.count(F.lit(1)).alias("_n"))
    # The smallest of (fewer lines last, number) is the most frequent number, the smaller one on ties.
    best = counts.groupBy("_name").agg(F.min(F.struct(-F.col("_n"), "_number"))["_number"].alias("_filled"))
    # Lines that look nothing up get keys of their own, which spreads them over the tasks of the
    # join. A cleaned name never holds the sign that begins them.
    wanted = F.coalesce(F.when(qcol("gl_account_number").isNull(), name), F.concat(F.lit("#"), F.col("row_num")))
    joined = lines.join(best, wanted == F.col("_name"), "left")
    return joined.withColumn("gl_account_number", F.coalesce("gl_account_number", "_filled")).select(*[qcol(c) for c in lines.columns])
