"""Approximate profiles for very large journals.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna summaries;
both merge per task before the shuffle, so their cost per group is a small fixed-size
sketch, however many lines a hot business unit or account holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.amounts import coerced_amount

# Relative standard deviation of the distinct-count sketches; 1% keeps estimates well inside
# a 5% tolerance, and small counts are exact.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_journals_by_unit(lines: DataFrame) -> DataFrame:
    """Estimated distinct journal numbers per business unit (NULL unit is a group)."""
    return lines.groupBy("business_unit").agg(
        F.approx_count_distinct("je_number", DISTINCT_RSD).cast("double").alias("est_journals")
    )


def approx_distinct_currencies_by_unit(lines: DataFrame) -> DataFrame:
    """Estimated distinct currency codes per business unit (exact text)."""
    return lines.groupBy("business_unit").agg(
        F.approx_count_distinct("functional_currency_code", DISTINCT_RSD).cast("double").alias("est_codes")
    )


def approx_amount_quantiles_by_account(lines: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of finite line amounts per GL account.

    Amounts are the coerced values; NaN and infinities are dropped. Groups with no value are
    omitted. ``n_values`` is exact.
    """
    amount = coerced_amount(F.col("functional_amount"))
    finite = lines.select("gl_account_number", amount.alias("amount")).where(
        ~F.isnan("amount") & (F.abs("amount") != F.lit(float("inf")))
    )
    return (
        finite.groupBy("gl_account_number")
        .agg(
            F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
            F.count(F.lit(1)).alias("n_values"),
        )
        .select(
            "gl_account_number",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            "n_values",
        )
    )


def approx_frequent_header_labels(columns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Header labels making up at least ``min_share`` of all delivered columns.

    Label counts come from one partial-aggregated count; the share threshold is a scalar
    subquery over the total, so nothing is collected to the driver. Counts are exact, which
    is within any tolerance an estimate would need.
    """
    total = columns.select(F.count(F.lit(1))).scalar()
    counts = columns.groupBy("header").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= total * F.lit(min_share)).select(
        "header", F.col("_n").cast("double").alias("est_count")
    )
