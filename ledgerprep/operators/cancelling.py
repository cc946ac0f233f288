"""Journals out of balance that cancel each other out within a delivered file.

A line booked under the wrong journal number leaves two journals out of balance by opposite
amounts; more lines can tie up three or four journals. Which totals add up to zero is found
by hash joins on partial sums: the sum of two totals is looked up among the negated totals,
and among the negated sums of two others. The joins see each total of a file once, however
many journals share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.functions.amounts import exact_total
from ledgerprep.operators.audit import line_money

# Pairing the totals of one file is spread over this many tasks.
PAIRING_TASKS = 16

# At most two pairs with a given sum can clash with the two totals they are to cancel, as a
# total stands in one such pair only. So three pairs for each sum lose no solution.
PAIRS_PER_SUM = 3


def _paired(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` with every row of ``right`` in the same extract."""
    spread = left.withColumn("_task", F.pmod(F.hash(*left.columns), F.lit(PAIRING_TASKS)))
    copied = right.withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(PAIRING_TASKS - 1))))
    return spread.join(copied, ["extract_id", "_task"]).drop("_task")


def _enough(total: str, others: list[str]) -> Column:
    """Whether as many journals have ``total`` as a set of it and ``others`` uses."""
    return F.col(f"n_{total}") > sum(((F.col(o) == F.col(total)).cast("int") for o in others), F.lit(0))


def _partners(found: DataFrame, names: list[str]) -> DataFrame:
    """One set for each total, as the totals of its other members."""
    chosen = found.groupBy("extract_id", "v").agg(F.min(F.struct(*names)).alias("set"))
    return chosen.select("extract_id", "v", F.array_sort(F.array(*[F.col("set")[n] for n in names])).alias("partners"))


def cancelling_totals(totals: DataFrame) -> DataFrame:
    """For each total, the smallest set of two to four that adds up to zero.

    ``totals`` holds ``extract_id``, ``v`` (never 0) and ``n_v``, the number of journals with
    that total. Returns ``extract_id, v, partners`` with the totals of the other members.
    """
    named = lambda name: totals.select("extract_id", F.col("v").alias(name), F.col("n_v").alias(f"n_{name}"))
    two = totals.join(totals.select("extract_id", (-F.col("v")).alias("v")), ["extract_id", "v"], "left_semi")
    two = two.select("extract_id", "v", F.array(-F.col("v")).alias("partners"))
    pairs = _paired(named("a"), named("b").drop("n_b")).where("(a < b or (a = b and n_a > 1)) and a + b <> 0")
    of_sum = Window.partitionBy("extract_id", "sum").orderBy("b")
    pairs = pairs.select("extract_id", (F.col("a") + F.col("b")).alias("sum"), F.col("a").alias("b"), F.col("b").alias("c"))
    pairs = materialise(pairs.withColumn("_n", F.row_number().over(of_sum)).where(F.col("_n") <= PAIRS_PER_SUM).drop("_n"))

    alone = totals.join(two, ["extract_id", "v"], "left_anti")
    three = alone.withColumn("sum", -F.col("v")).join(pairs, ["extract_id", "sum"]).where(_enough("v", ["b", "c"]))
    three = materialise(_partners(three, ["b", "c"]))

    alone = alone.join(three, ["extract_id", "v"], "left_anti")
    four = _paired(alone, named("a")).withColumn("sum", -F.col("v") - F.col("a")).join(pairs, ["extract_id", "sum"])
    four = _partners(four.where(_enough("v", ["a", "b", "c"]) & _enough("a", ["v", "b", "c"])), ["a", "b", "c"])
    return two.unionByName(three).unionByName(four)


def cancelling_journals(lines: DataFrame) -> DataFrame:
    """Journals of one extract whose totals add up to zero together, in sets of two to four:
    ``extract_id, je_number, total_amount, set_size, partners``.

    One row per journal that belongs to such a set, with the size of its smallest set and the
    numbers of the other journals in one set of that size. Copies of a line count once. Journals
    in balance or without an exact total take no part. A NULL number is one journal.
    """
    once = lines.select("extract_id", "row_num", "je_number", line_money(lines).alias("money")).dropDuplicates(["extract_id", "row_num"])
    journals = once.groupBy("extract_id", "je_number").agg(exact_total(F.col("money")).alias("total_amount")).where("total_amount <> 0")
    same_total = Window.partitionBy("extract_id", "total_amount").orderBy("je_number")
    ranked = materialise(
        journals.withColumn("v", (F.col("total_amount") * 100).cast("long")).withColumn("place", F.row_number().over(same_total))
    )
    sets = cancelling_totals(ranked.groupBy("extract_id", "v").agg(F.count(F.lit(1)).alias("n_v")))

    # Each partner total names its first journals; a journal is never its own partner.
    members = ranked.join(sets, ["extract_id", "v"]).select(
        "extract_id", "je_number", "total_amount", "v", "place", "partners", F.posexplode("partners").alias("_i", "partner")
    )
    nth = F.col("_i") - F.array_position("partners", F.col("partner")) + 2
    nth = nth + ((F.col("partner") == F.col("v")) & (nth >= F.col("place"))).cast("int")
    named = ranked.select("extract_id", F.col("v").alias("partner"), F.col("place").alias("_nth"), F.struct("je_number").alias("_name"))
    return (
        members.withColumn("_nth", nth.cast("int"))
        .join(named, ["extract_id", "partner", "_nth"])
        .groupBy("extract_id", "je_number", "total_amount")
        .agg(F.collect_list("_name")["je_number"].alias("partners"))
        .select("extract_id", "je_number", "total_amount", (F.size("partners") + 1).alias("set_size"), "partners")
    )
