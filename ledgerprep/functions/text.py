"""Text predicates and label cleaning as native Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Column by exact name, safe for names holding dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def blank(c: Column) -> Column:
    """True when the value is NULL or empty after trimming U+0020 spaces; never NULL.

    Only the plain space is trimmed: a tab, a no-break space or an ideographic space is
    content, so a field holding one is not blank.
    """
    return F.coalesce(F.trim(c.cast("string")) == F.lit(""), F.lit(True))


def all_blank(columns: Iterable[str]) -> Column:
    """True when every listed column is blank (True for an empty list)."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & blank(qcol(name))
    return cond


def any_blank(columns: Iterable[str]) -> Column:
    """True when at least one listed column is blank (False for an empty list)."""
    cond = F.lit(False)
    for name in columns:
        cond = cond | blank(qcol(name))
    return cond


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def clean_label(c: Column) -> Column:
    """Normalise a header label for matching.

    Lower-case, strip surrounding whitespace, delete every character that is not a letter,
    digit, underscore or whitespace (Unicode-aware), then collapse whitespace runs to one
    space. Stripping comes first, so ``Period #`` keeps a trailing space: ``period ``.
    """
    lowered = strip_whitespace(F.lower(c))
    kept = F.regexp_replace(lowered, r"(?U)[^\p{L}\p{N}_\s]", "")
    return F.regexp_replace(kept, r"(?U)\s+", " ")
