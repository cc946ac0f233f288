"""Findings over journals whose files were delivered more than once.

A re-delivered file replaces its earlier delivery. These reports work on the lines that
count after that, or show what a re-delivery changed. Within an extract, lines with equal
row numbers are copies of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.functions.amounts import MONEY_TYPE, amount_value
from ledgerprep.functions.dates import parse_mixed_date
from ledgerprep.operators.audit import line_money, out_of_balance
from ledgerprep.operators.redelivery import winning_extracts
from ledgerprep.operators.repair import repaired_number
from ledgerprep.schema import JOURNAL_FIELDS


def counting_lines(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """The lines of each file's latest delivery; lines of unknown extracts do not count."""
    return lines.join(winning_extracts(extracts).select("extract_id"), "extract_id", "left_semi")


def _exact(total: Column, unusable: Column) -> Column:
    return F.when(unusable == 0, total.try_cast(MONEY_TYPE))


def account_and_currency() -> list[Column]:
    """The GL account number without surrounding spaces and the currency code in upper case too;
    blank ones are NULL."""
    trimmed = lambda c: F.nullif(F.trim(F.col(c)), F.lit(""))
    return [
        trimmed("gl_account_number").alias("gl_account_number"),
        F.upper(trimmed("functional_currency_code")).alias("functional_currency_code"),
    ]


def account_rollforward(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Opening balance, movement and closing balance per GL account, currency and month.

    Copies of a line count once. Lines without a readable effective date form a month of
    their own (NULL) before all others. A balance is NULL from the first movement that could
    not be summed. The running sum is taken over one row per month, not over lines.
    """
    once = counting_lines(lines, extracts).dropDuplicates(["extract_id", "row_num"])
    movements = (
        once.select(
            *account_and_currency(),
            F.trunc(parse_mixed_date(F.col("effective_date")), "month").alias("month"),
            line_money(lines).alias("_money"),
        )
        .groupBy("gl_account_number", "functional_currency_code", "month")
        .agg(_exact(F.sum("_money"), F.count_if(F.col("_money").isNull())).alias("movement"))
    )
    months = Window.partitionBy("gl_account_number", "functional_currency_code").orderBy(F.col("month").asc_nulls_first())

    def balance(upto: int) -> Column:
        span = months.rowsBetween(Window.unboundedPreceding, upto)
        return _exact(F.coalesce(F.sum("movement").over(span), F.lit(0)), F.count_if(F.col("movement").isNull()).over(span))

    return movements.select(
        "gl_account_number",
        "functional_currency_code",
        "month",
        balance(-1).alias("opening_balance"),
        "movement",
        balance(0).alias("closing_balance"),
    )


def imbalance_causes(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Each journal out of balance with the first explanation that fits.

    ``redelivery``: the lines that count after re-deliveries balance. ``repeated_lines``: they
    do once copies are left out. ``split_number``: so do all journals together whose numbers
    differ only in case or surrounding spaces. ``unreadable_amount``: an amount is missing or
    cannot be summed. Otherwise ``unexplained``. ``corrected_total`` is the total without
    replaced deliveries and copies.
    """
    copies = (
        lines.select(
            "je_number",
            "extract_id",
            "row_num",
            line_money(lines).alias("_money"),
            amount_value(F.col("functional_amount")).isNull().alias("_unread"),
        )
        .groupBy("je_number", "extract_id", "row_num")
        .agg(F.sum("_money").alias("_all"), F.first("_money").alias("_once"), F.max("_unread").alias("_unread"))
    )
    latest = winning_extracts(extracts).select("extract_id", F.lit(True).alias("_latest"))
    counts = F.coalesce(F.col("_latest"), F.lit(False))
    kept = lambda c: F.coalesce(F.sum(F.when(counts, F.col(c))), F.lit(0))
    unusable = F.col("_once").isNull()
    journals = (
        copies.join(latest, "extract_id", "left")
        .groupBy("je_number")
        .agg(
            _exact(F.sum("_all"), F.count_if(unusable)).alias("total_amount"),
            _exact(kept("_all"), F.count_if(counts & unusable)).alias("_kept_total"),
            _exact(kept("_once"), F.count_if(counts & unusable)).alias("corrected_total"),
            F.count_if(counts & F.col("_unread")).alias("_unread"),
        )
    )
    # Spellings of one number are few, so these windows stay small.
    spellings = Window.partitionBy(F.lower(F.trim("je_number")))
    together = _exact(F.sum("corrected_total").over(spellings), F.count_if(F.col("corrected_total").isNull()).over(spellings))
    cause = (
        F.when(F.col("_kept_total") == 0, "redelivery")
        .when(F.col("corrected_total") == 0, "repeated_lines")
        .when(F.col("_together") == 0, "split_number")
        .when((F.col("_unread") > 0) | F.col("corrected_total").isNull(), "unreadable_amount")
        .otherwise("unexplained")
    )
    return out_of_balance(journals.withColumn("_together", together)).select(
        "je_number", "total_amount", "corrected_total", cause.alias("cause")
    )


def redelivery_changes(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """What each re-delivered file changed against its previous delivery, field by field.

    Lines match by row number. A line that only one of the two deliveries has is compared
    with an all-NULL one and reported as ``added`` or ``removed``. Only lines of files that
    were loaded more than once are compared or searched for copies.
    """
    deliveries = extracts.where("status = 'loaded'").select("file_name", "received_at", "extract_id").distinct()
    order = Window.partitionBy("file_name").orderBy("received_at", "extract_id")
    pairs = deliveries.select("extract_id", F.lag("extract_id").over(order).alias("previous_extract_id")).where(
        "previous_extract_id is not null"
    )
    compared = pairs.select(F.explode(F.array("extract_id", "previous_extract_id")).alias("extract_id")).distinct()
    once = lines.join(compared, "extract_id", "left_semi").dropDuplicates(["extract_id", "row_num"])
    once = once.select("extract_id", "row_num", F.struct(*JOURNAL_FIELDS).alias("fields"))
    new = once.withColumnRenamed("fields", "new").join(pairs, "extract_id")
    old = once.select(F.col("extract_id").alias("previous_extract_id"), "row_num", F.col("fields").alias("old")).join(
        pairs, "previous_extract_id"
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in JOURNAL_FIELDS]
    )
    return (
        new.join(old, ["extract_id", "previous_extract_id", "row_num"], "full_outer")
        .select("extract_id", "previous_extract_id", "row_num", change.alias("change"), F.inline(values))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("extract_id", "previous_extract_id", "row_num", "column_name", "change", "old_value", "new_value")
    )


def journals_posted_twice(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Journals with the same lines under different numbers:
    ``je_number, first_je_number, n_lines, debit_total``.

    Lines are the same if account, currency, month and amount are. Journal numbers lose
    surrounding spaces and case. Journals with one line, with only zero amounts or with an
    amount that cannot be summed are left out. The content of a journal is compared by sums of
    its lines' hashes, which do not depend on their order and are added up before the shuffle,
    so a journal of any size costs one row per task.
    """
    once = counting_lines(lines, extracts).dropDuplicates(["extract_id", "row_num"])
    described = once.select(
        repaired_number(F.col("je_number")).alias("je_number"),
        *account_and_currency(),
        F.trunc(parse_mixed_date(F.col("effective_date")), "month").alias("month"),
        line_money(lines).alias("money"),
    ).where("je_number <> ''")
    # A hash skips NULLs, so their places are hashed too.
    content = [c for name in ("gl_account_number", "functional_currency_code", "month") for c in (F.col(name).isNull(), F.col(name))]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *content, "money").cast("decimal(20,0)")).alias(f"_hash{seed}") for seed in (1, 2)]
    debits = F.sum(F.when(F.col("money") > 0, F.col("money")).otherwise(0))
    journals = described.groupBy("je_number").agg(
        F.count(F.lit(1)).alias("n_lines"),
        debits.try_cast(MONEY_TYPE).alias("debit_total"),
        F.count_if(F.col("money").isNull()).alias("_unusable"),
        F.count_if(F.col("money") != 0).alias("_amounts"),
        *hashes,
    )
    journals = journals.where("n_lines > 1 and _unusable = 0 and _amounts > 0")
    same = ["n_lines", "_hash1", "_hash2"]
    repeated = journals.groupBy(*same).agg(F.min("je_number").alias("first_je_number"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return journals.join(repeated, same).select("je_number", "first_je_number", "n_lines", "debit_total")
