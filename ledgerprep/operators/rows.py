"""Row-level filters and flags: empty rows, required fields and critical gaps.

"Empty" and "blank" use the plain-space rule of :func:`ledgerprep.functions.text.blank`.
Lineage columns (extract, row number, arrival time) are never journal content, so by default
only the journal fields decide whether a row is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.text import all_blank, any_blank, qcol
from ledgerprep.schema import CRITICAL_FIELDS, LINEAGE_COLUMNS, REQUIRED_FIELDS

EMPTY_FLAG = "is_empty_row"

# So many keys of repeated lines, two numbers each, are sent to every task.
FEW_KEYS = 1_000_000


def content_columns(df: DataFrame, ignore: Sequence[str] = LINEAGE_COLUMNS) -> list[str]:
    """Columns that count as row content: all but the ignored ones."""
    skip = set(ignore)
    return [c for c in df.columns if c not in skip]


def empty_row(df: DataFrame, ignore: Sequence[str] = LINEAGE_COLUMNS) -> Column:
    """True when every content column of the row is blank; never NULL."""
    return all_blank(content_columns(df, ignore))


def drop_empty_rows(df: DataFrame, ignore: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Keep rows with at least one non-blank content column; rows pass unchanged."""
    return df.filter(~empty_row(df, ignore))


def flag_empty_rows(df: DataFrame, ignore: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Append ``is_empty_row``: true when every content column is blank."""
    return df.withColumn(EMPTY_FLAG, empty_row(df, ignore))


def required_present(df: DataFrame, required: Sequence[str] | None = REQUIRED_FIELDS) -> Column:
    """True when every listed column that exists in ``df`` is non-blank.

    Names absent from the table are ignored; with none left the condition is true.
    """
    present = [c for c in (required or ()) if c in df.columns]
    return ~any_blank(present)


def require_columns(df: DataFrame, required: Sequence[str] | None = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows whose listed columns are all filled in (strict mode)."""
    present = [c for c in (required or ()) if c in df.columns]
    if not present:
        return df
    return df.filter(required_present(df, present))


def skip_empty_rows(
    df: DataFrame,
    required: Sequence[str] | None = None,
    mode: str = "auto",
    ignore: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Dispatch on ``mode``: ``auto`` drops, ``flag`` marks, ``strict`` requires fields."""
    if mode == "auto":
        return drop_empty_rows(df, ignore)
    if mode == "flag":
        return flag_empty_rows(df, ignore)
    if mode == "strict":
        return require_columns(df, required)
    raise ValueError(f"unknown mode {mode!r}; use 'auto', 'flag' or 'strict'")


def missing_columns(df: DataFrame, fields: Sequence[str] = CRITICAL_FIELDS) -> Column:
    """Comma-separated names of the listed fields that are NULL, in listed order; an absent
    field is reported as missing on every row."""
    parts = [
        F.when(qcol(f).isNull(), F.lit(f)) if f in df.columns else F.lit(f)
        for f in fields
    ]
    return F.concat_ws(",", *parts)


def missing_critical_rows(df: DataFrame, fields: Sequence[str] = CRITICAL_FIELDS) -> DataFrame:
    """Rows with a NULL in at least one critical field, with ``missing_columns`` naming them.

    Only NULL counts as missing; blank text is present. The journal itself is untouched.
    """
    return df.filter(any_null(df, fields)).withColumn("missing_columns", missing_columns(df, fields))


def any_null(df: DataFrame, fields: Sequence[str] = CRITICAL_FIELDS) -> Column:
    """True when a listed field is NULL (an absent field counts as NULL).

    Written as a plain OR of ``IS NULL`` tests so that Parquet scans receive it as a pushed
    filter and skip row groups whose statistics show no NULLs.
    """
    if any(f not in df.columns for f in fields):
        return F.lit(True)
    cond = F.lit(False)
    for f in fields:
        cond = cond | qcol(f).isNull()
    return cond


def repeated_once(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """``lines`` with one of each group of copies: rows equal in ``extract_id`` and ``row_num``.

    ``repeated`` is a stored table with those two columns for every line that has copies. Only
    these lines are brought together; all others pass without a shuffle or a sort.
    """
    keys = ["extract_id", "row_num"]
    if repeated.count() <= FEW_KEYS:
        repeated = F.broadcast(repeated)
    same = lines["extract_id"].eqNullSafe(repeated["extract_id"]) & lines["row_num"].eqNullSafe(repeated["row_num"])
    single = lines.join(repeated, same, "left_anti")
    return single.unionByName(lines.join(repeated, same, "left_semi").dropDuplicates(keys))
