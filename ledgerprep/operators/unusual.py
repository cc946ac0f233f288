"""Amounts far outside what their account normally carries.

An account's normal range comes from exact medians. They are found without sorting an
account or gathering it in one task: each pass counts the amounts by their next 16 bits and
keeps the range that holds the middle, so four passes pin down any 64-bit value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.functions.amounts import amount_value, money
from ledgerprep.functions.text import qcol
from ledgerprep.operators.deliveries import account_and_currency, counting_lines

_BITS = 16

# Cents are shifted by this much, so that no amount is negative; money has at most 18 digits.
_OFFSET = 1 << 60


# One account may hold a large share of all lines; its rows join in this many tasks.
_PARTS = 16


def _join_group(rows: DataFrame, groups: DataFrame, value: str, also: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` joined by group (and the columns ``also``) with the few rows that ``groups`` has for each.

    A group's rows are dealt out by ``value``, and its few rows are copied to each part.
    """
    dealt = rows.withColumn("_part", F.pmod(F.hash(value), F.lit(_PARTS)))
    copied = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    return dealt.join(copied, ["group", "_part", *also]).drop("_part")


def middle_values(counts: DataFrame) -> DataFrame:
    """The lower and upper middle value of each group: ``group, low, high``, equal for an odd number.

    ``counts`` holds ``group``, ``value`` (a whole number from 0 to 2**63 - 1) and ``n``, how often
    the group has it. It is read once for each pass.
    """
    size = F.sum("n")
    ranks = F.array(F.floor((size + 1) / 2), F.floor(size / 2) + 1)
    place = counts.groupBy("group").agg(ranks.alias("ranks")).select("group", F.posexplode("ranks").alias("middle", "rank"))
    place = place.withColumn("range", F.lit(0).cast("long"))
    upto = Window.partitionBy("group", "middle").orderBy("next")
    for shift in range(64 - _BITS, -1, -_BITS):
        # A shift by all 64 bits would be none at all, so the first pass takes two steps.
        above = F.shiftrightunsigned(F.shiftrightunsigned("value", shift), _BITS)
        inside = counts.withColumn("range", above).withColumn("next", F.shiftrightunsigned("value", shift))
        split = _join_group(inside, place, "value", ("range",)).groupBy("group", "middle", "rank", "next").agg(F.sum("n").alias("n"))
        before = F.sum("n").over(upto) - F.col("n")
        split = split.withColumn("before", before).where("before < rank and rank <= before + n")
        place = split.select("group", "middle", (F.col("rank") - F.col("before")).alias("rank"), F.col("next").alias("range"))
    return place.groupBy("group").agg(F.min("range").alias("low"), F.max("range").alias("high"))


def _medians(rows: DataFrame, value: Column) -> DataFrame:
    return middle_values(materialise(rows.groupBy("group", value.alias("value")).agg(F.sum("n").alias("n"))))


def unusual_amounts(lines: DataFrame, extracts: DataFrame, factor: float = 100) -> DataFrame:
    """Lines whose amount is further from its account's median than ``factor`` times the spread:
    ``extract_id, row_num, gl_account_number, functional_currency_code, amount, median_amount, spread``.

    Accounts are judged per currency. ``spread`` is the median distance from the median. With a
    spread of 0 every other amount is listed. Lines of replaced deliveries, copies, and lines
    without an exact amount are left out.
    """
    once = counting_lines(lines, extracts).dropDuplicates(["extract_id", "row_num"])
    cents = (money(amount_value(qcol("functional_amount"))) * 100).cast("long")
    rows = materialise(
        once.select("extract_id", "row_num", F.struct(*account_and_currency()).alias("group"), cents.alias("cents")).where("cents is not null")
    )
    amounts = materialise(rows.groupBy("group", "cents").agg(F.count(F.lit(1)).alias("n")))
    middle = _medians(amounts, F.col("cents") + _OFFSET)
    medians = materialise(middle.select("group", (F.col("low") - _OFFSET + F.col("high") - _OFFSET).alias("twice_median")))

    # Twice the distance in cents stays a whole number and within 64 bits.
    distance = F.abs(F.col("cents") * 2 - F.col("twice_median"))
    spreads = _medians(_join_group(amounts, medians, "cents"), distance)
    limits = medians.join(spreads, "group").withColumn("four_spreads", F.col("low").cast("decimal(20,0)") + F.col("high"))
    exact = lambda c, kind: F.col(c).cast("decimal(20,0)").cast(kind)
    return (
        _join_group(rows, limits, "row_num")
        .where(distance.cast("decimal(20,0)") * 2 > F.col("four_spreads") * F.lit(Decimal(str(factor))))
        .select(
            "extract_id",
            "row_num",
            "group.*",
            (F.col("cents").cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("amount"),
            (exact("twice_median", "decimal(20,0)") / 200).cast("decimal(19,3)").alias("median_amount"),
            (exact("four_spreads", "decimal(21,0)") / 400).cast("decimal(21,4)").alias("spread"),
        )
    )
