"""Pairs of nearly equal names in a vocabulary of any size.

Scoring all pairs would grow with the square of the vocabulary. But a pair that scores high
differs in few characters. Cut one name into one piece more than these: at least one piece
then stands unchanged in the other name, close to its own place. Names are joined on such
pieces, and only the pairs found are scored. No pair at or above the threshold is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.similarity import pair_ratio
from ledgerprep.functions.text import clean_label, qcol, strip_whitespace


def _differing(short: Column, long: Column, threshold: float) -> Column:
    """How many characters may have no partner in names of these lengths that reach the threshold.

    The score is twice the matched characters over all characters. The unmatched ones are odd
    in number exactly if all are.
    """
    both = short + long
    most = F.floor(both * (1 - threshold) + F.lit(1e-9)).cast("int")
    return most - F.pmod(both - most, F.lit(2))


def _numbers(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last))


def _piece_start(piece: Column) -> Column:
    return F.floor(piece * F.col("short") / (F.col("differing") + 1)).cast("int")


def similar_pairs(names: DataFrame, threshold: float = 0.9) -> DataFrame:
    """All pairs of different ``name`` values that score at least ``threshold`` (above 0.5):
    ``name_a, name_b, score``.

    ``names`` holds distinct names that are not empty. ``name_a`` is the smaller one by code
    points, and the score is the sequence similarity of the two in that order.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    size = F.char_length("name")
    reach = (2 - threshold) / threshold  # lengths further apart than this ratio cannot reach the threshold
    piece = F.col("piece")
    pieces = lambda df: df.withColumn("differing", _differing(F.col("short"), F.col("long"), threshold)).withColumn(
        "piece", F.explode(_numbers(F.lit(0), F.col("differing")))
    )
    shorter = names.select("name", size.alias("short"), F.explode(_numbers(size, F.floor(size * reach + 1e-9).cast("int"))).alias("long"))
    shorter = pieces(shorter).select(
        F.col("name").alias("short_name"),
        "short",
        "long",
        "piece",
        F.substring("name", _piece_start(piece) + 1, _piece_start(piece + 1) - _piece_start(piece)).alias("text"),
    )
    longer = names.select("name", size.alias("long"), F.explode(_numbers(F.ceil(size / reach - 1e-9).cast("int"), size)).alias("short"))
    gap = F.col("long") - F.col("short")
    spare = F.floor((F.col("differing") - gap) / 2).cast("int")
    longer = pieces(longer).withColumn("shift", F.explode(_numbers(-spare, gap + spare)))
    start = _piece_start(piece) + F.col("shift")
    longer = longer.where((start >= 0) & (start < F.col("long"))).select(
        F.col("name").alias("long_name"),
        "short",
        "long",
        "piece",
        F.substring("name", start + 1, _piece_start(piece + 1) - _piece_start(piece)).alias("text"),
    )
    found = shorter.join(longer.distinct(), ["short", "long", "piece", "text"]).where(
        (F.col("short") < F.col("long")) | (F.col("short_name") < F.col("long_name"))
    )
    pairs = found.select(
        F.least("short_name", "long_name").alias("name_a"), F.greatest("short_name", "long_name").alias("name_b")
    ).distinct()
    return pairs.withColumn("score", pair_ratio()("name_a", "name_b")).where(F.col("score") >= threshold)


def similar_account_names(lines: DataFrame, threshold: float = 0.9, column: str = "gl_account_name") -> DataFrame:
    """Nearly equal account names with their line counts:
    ``name_a, name_b, score, n_lines_a, n_lines_b``.

    Names are compared after label cleaning and without surrounding white space; NULL and empty
    ones are left out.
    """
    names = lines.groupBy(strip_whitespace(clean_label(qcol(column))).alias("name")).agg(F.count(F.lit(1)).alias("n_lines"))
    names = names.where("name <> ''")
    counts = lambda side: names.select(F.col("name").alias(f"name_{side}"), F.col("n_lines").alias(f"n_lines_{side}"))
    pairs = similar_pairs(names.select("name"), threshold)
    return pairs.join(counts("a"), "name_a").join(counts("b"), "name_b").select("name_a", "name_b", "score", "n_lines_a", "n_lines_b")
