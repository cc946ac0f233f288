"""Header-label queries over the delivered extract layouts (``extract_columns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import audit, matching, similar_names
from ledgerprep.sources.tables import journal_lines, read_table


def _columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_columns").select("extract_id", "position", "header")


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered label with its cleaned form."""
    return matching.clean_labels(_columns(spark, data_dir))


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivered label scored against every canonical journal name."""
    return matching.similarity_scores(_columns(spark, data_dir))


def fuzzy_match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivered label with its best canonical name and score, if any."""
    return matching.fuzzy_match_labels(_columns(spark, data_dir))


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered column with the name it takes: canonical for winners, else its label."""
    return matching.conform_headers(_columns(spark, data_dir))


def header_label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label with its extract and column counts, match and score."""
    return matching.header_label_inventory(_columns(spark, data_dir))


def extract_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical journal fields that no column of an extract supplies."""
    return matching.extract_missing_fields(_columns(spark, data_dir))


def header_conflicts_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical names claimed by two or more columns of one extract."""
    return matching.header_conflicts_by_extract(_columns(spark, data_dir))


def extract_layout_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts grouped by their exact header layout."""
    return matching.extract_layout_groups(_columns(spark, data_dir))


def account_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differently written account names per GL account number, after label cleaning."""
    return audit.account_name_variants(journal_lines(spark, data_dir))


def similar_account_names(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of account names that are nearly the same, with their line counts."""
    return similar_names.similar_account_names(journal_lines(spark, data_dir), threshold)
