"""Date normalisation of journal tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprep.functions.dates import mixed_date_orders, parse_mixed_date
from ledgerprep.functions.text import qcol

DATE_FIELDS = ("period", "effective_date", "entry_date")


def parse_dates(df: DataFrame, column: str = "effective_date", output: str = "parsed_date") -> DataFrame:
    """Add ``output``: the date read from ``column`` by the mixed-format rule."""
    return df.withColumn(output, parse_mixed_date(qcol(column)))


def normalise_date_columns(df: DataFrame, columns: Sequence[str] = DATE_FIELDS) -> DataFrame:
    """Turn the listed text columns into dates in place; date columns pass through.

    One projection covers all columns, and applying it to its own output changes nothing.
    """
    changes = {
        c: parse_mixed_date(qcol(c))
        for c in columns
        if c in df.columns and not isinstance(df.schema[c].dataType, T.DateType)
    }
    return df.withColumns(changes) if changes else df


def fill_period_from_effective(
    df: DataFrame, period: str = "period", effective: str = "effective_date"
) -> DataFrame:
    """After date normalisation: a NULL period date takes the first day of the effective
    date's month."""
    if period not in df.columns or effective not in df.columns:
        return df
    return df.withColumn(period, F.coalesce(qcol(period), F.trunc(qcol(effective), "month")))


def extract_date_orders(df: DataFrame, column: str = "effective_date") -> DataFrame:
    """Extracts that write the day before the month: ``extract_id``.

    Number dates such as ``13/04/2024`` are real in one order only. An extract is listed if
    more of its lines show the day first than the month first; copies of a line count once.
    """
    text = qcol(column)
    # A number date has digits around two separators; other text is not read again.
    candidates = df.where(text.rlike(r"\d[-/.]\d{1,2}[-/.]\d")).select("extract_id", "row_num", mixed_date_orders(text).alias("read"))
    month_first, day_first = F.col("read.month_first"), F.col("read.day_first")
    clear = candidates.where(month_first.isNull() != day_first.isNull()).groupBy("extract_id", "row_num")
    votes = clear.agg(F.first(F.when(day_first.isNotNull(), 1).otherwise(-1)).alias("vote"))
    return votes.groupBy("extract_id").agg(F.sum("vote").alias("votes")).where("votes > 0").select("extract_id")


def parse_dates_by_extract(df: DataFrame, column: str = "effective_date", output: str = "parsed_date") -> DataFrame:
    """Add ``output``: the date read from ``column``, in the day and month order of its extract.

    Only number dates that are real in both orders depend on it; without evidence they are
    read month first, like :func:`parse_dates`. Every row is kept.
    """
    orders = extract_date_orders(df, column).withColumn("_day_first", F.lit(True))
    day_first = F.when(F.col("_day_first"), F.col("_read.day_first"))
    parsed = F.coalesce("_read.date", day_first, "_read.month_first", "_read.day_first")
    read = df.withColumn("_read", mixed_date_orders(qcol(column)))
    return read.join(orders, "extract_id", "left").select(*[qcol(c) for c in df.columns], parsed.alias(output))
