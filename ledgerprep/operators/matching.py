"""Matching delivered header labels to the canonical journal names.

Extracts label their columns inconsistently (``JE Num``, ``Amout``, `` BU``). Labels are
cleaned, compared exactly with the canonical names, then scored against the vocabulary of
names and aliases. The expensive scoring runs once per *distinct* label, never per column
or per row, and the vocabulary travels inside the scoring function, so no join fans rows
out against it.

Matching rules:

1. a cleaned label equal to a lower-cased canonical name wins outright with score 1.0;
2. otherwise the highest ratio wins if it is at least the threshold and above zero;
3. ties go to the earliest candidate in vocabulary priority order.

Within one extract a canonical name goes to one column only: an exact-rule winner first,
then the highest score, then the lowest position; other columns keep their labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.functions.similarity import best_candidate, scores_against
from ledgerprep.functions.text import clean_label
from ledgerprep.schema import CANONICAL_NAMES, MATCH_THRESHOLD, vocabulary



def _names() -> Column:
    return F.array(*[F.lit(n) for n in CANONICAL_NAMES])


def _lower_names() -> Column:
    return F.array(*[F.lit(n.lower()) for n in CANONICAL_NAMES])


def _candidate_names() -> Column:
    return F.array(*[F.lit(name) for _, name, _ in vocabulary()])


def clean_labels(columns: DataFrame, label: str = "header") -> DataFrame:
    """Add ``cleaned``: the label normalised for matching."""
    return columns.withColumn("cleaned", clean_label(F.col(label)))


def match_labels(labels: DataFrame, label: str = "header", threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Add ``match``, ``score`` and ``exact`` to a table of labels.

    Call it on distinct labels: scoring is the costly step and depends on the label alone.
    """
    cleaned = clean_label(F.col(label))
    exact_pos = F.array_position(_lower_names(), cleaned)
    best = best_candidate(threshold)(cleaned)
    with_best = labels.withColumn("_exact_pos", exact_pos).withColumn(
        "_best", F.when(F.col("_exact_pos") == 0, best)
    )
    # Guard the lookup: a NULL index into a literal array must stay NULL.
    priority = F.col("_best.priority")
    fuzzy_match = F.when(priority.isNotNull(), F.element_at(_candidate_names(), priority + 1))
    return (
        with_best.withColumn("exact", F.col("_exact_pos") > 0)
        .withColumn(
            "match",
            F.when(F.col("exact"), F.element_at(_names(), F.col("_exact_pos").cast("int"))).otherwise(fuzzy_match),
        )
        .withColumn("score", F.when(F.col("exact"), F.lit(1.0)).otherwise(F.col("_best.score")))
        .drop("_exact_pos", "_best")
    )


def fuzzy_match_labels(columns: DataFrame, label: str = "header", threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """One row per distinct label: ``header, match, score``."""
    distinct = columns.select(label).distinct()
    return match_labels(distinct, label, threshold).select(label, "match", "score")


def similarity_scores(columns: DataFrame, label: str = "header") -> DataFrame:
    """Every distinct label scored against every canonical name.

    Columns: ``header, canonical_name, score``. The scores of one label come back as one
    array from a single UDF call and are unpacked with ``posexplode``: a projection, not a
    cross join.
    """
    distinct = columns.select(label).distinct()
    scored = distinct.withColumn("_scores", scores_against(CANONICAL_NAMES)(F.col(label)))
    return scored.select(
        label,
        F.posexplode("_scores").alias("_i", "score"),
    ).select(label, F.element_at(_names(), F.col("_i") + 1).alias("canonical_name"), "score")


def ranked_columns(columns: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Extract columns with their label's match and their rank among the extract's columns
    matching the same name (1 = the column that receives the name).

    The label table is one row per distinct label; adaptive execution broadcasts it when it
    is small and shuffles otherwise. The ranking window is partitioned by extract and name,
    so a partition never holds more than one extract's columns.
    """
    matches = match_labels(columns.select("header").distinct(), "header", threshold)
    labelled = columns.join(matches, "header", "left")
    w = Window.partitionBy("extract_id", "match").orderBy(
        F.col("exact").desc(), F.col("score").desc(), F.col("position").asc()
    )
    return labelled.withColumn("rank", F.when(F.col("match").isNotNull(), F.row_number().over(w)))


def conform_headers(columns: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """``extract_id, position, header, column_name``: the canonical name for the winning
    column of each matched name, the delivered label for every other column."""
    ranked = ranked_columns(columns, threshold)
    name = F.when(F.col("rank") == 1, F.col("match")).otherwise(F.col("header"))
    return ranked.select("extract_id", "position", "header", name.alias("column_name"))


def extract_missing_fields(columns: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """``extract_id, canonical_name`` for each canonical name no column of the extract got."""
    conformed = conform_headers(columns, threshold)
    per_extract = conformed.groupBy("extract_id").agg(F.collect_set("column_name").alias("_names"))
    return per_extract.select(
        "extract_id", F.explode(F.array_except(_names(), F.col("_names"))).alias("canonical_name")
    )


def header_conflicts_by_extract(columns: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Extracts where two or more columns match the same canonical name.

    Columns: ``extract_id, canonical_name, n_columns, positions`` (sorted),
    ``winner_position`` (the column that receives the name).
    """
    ranked = ranked_columns(columns, threshold).where(F.col("match").isNotNull())
    return (
        ranked.groupBy("extract_id", F.col("match").alias("canonical_name"))
        .agg(
            F.count(F.lit(1)).alias("n_columns"),
            F.array_sort(F.collect_list("position")).alias("positions"),
            F.min_by("position", "rank").alias("winner_position"),
        )
        .where(F.col("n_columns") >= 2)
    )


def header_label_inventory(columns: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Per distinct label: extracts using it, columns carrying it, its match and score.

    Counting runs first, so the scoring UDF sees one row per label.
    """
    counts = columns.groupBy("header").agg(
        F.count_distinct("extract_id").alias("n_extracts"), F.count(F.lit(1)).alias("n_columns")
    )
    return match_labels(counts, "header", threshold).select("header", "n_extracts", "n_columns", "match", "score")


def extract_layout_groups(columns: DataFrame) -> DataFrame:
    """Extracts grouped by exact header layout (labels in position order).

    Columns: ``headers, n_extracts, extract_ids`` (sorted).
    """
    layouts = columns.groupBy("extract_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "header"))).alias("_cols")
    )
    return (
        layouts.select("extract_id", F.transform("_cols", lambda c: c["header"]).alias("headers"))
        .groupBy("headers")
        .agg(F.count(F.lit(1)).alias("n_extracts"), F.array_sort(F.collect_list("extract_id")).alias("extract_ids"))
    )
