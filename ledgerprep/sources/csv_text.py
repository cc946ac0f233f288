"""Parsing raw CSV text held one physical line per row.

Landed extracts arrive as text: ``extract_text(extract_id, line_no, line)`` with line 0 the
header. Parsing happens line by line inside the JVM with regular expressions and
higher-order array functions, so it scales with the number of lines and never collects a
file anywhere. The rules follow Spark's own CSV reader defaults:

* fields split on commas; a field that starts with a double quote runs to its closing quote,
  ``""`` inside it is one quote and commas inside are kept;
* unquoted fields keep their leading and trailing spaces;
* an empty field is NULL; empty lines are skipped; a line of only commas is a record of
  NULLs; records shorter than the header are padded with NULL and longer ones are cut;
* an empty header name becomes ``_c`` plus its 0-based position, and a name occurring more
  than once (ignoring case) gets its 0-based position appended, as in ``b1``, ``b2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.operators.matching import ranked_columns
from ledgerprep.operators.scan import fixed_blocks
from ledgerprep.schema import CANONICAL_NAMES, FIELD_FOR_NAME

# One field per match: a leading comma, then a quoted field or a run of non-commas. A comma
# is put in front of every line so that each field, the first included, starts with one.
# The possessive repeat takes a quoted field of any length without recursion.
_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'


def split_csv_line(line: Column) -> Column:
    """``array<string>`` of the fields of one CSV line (quotes resolved, empty as NULL)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, lambda x: F.nullif(_unquote(x), F.lit("")))


def _unquote(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(x)


def header_names(fields: Column) -> Column:
    """Column names for a parsed header: empty names become ``_c<i>``; names repeated
    (ignoring case) get their 0-based position appended."""
    return F.transform(
        fields,
        lambda x, i: F.when(x.isNull(), F.concat(F.lit("_c"), i.cast("string")))
        .when(F.size(F.filter(fields, lambda y: F.lower(y) == F.lower(x))) > 1, F.concat(x, i.cast("string")))
        .otherwise(x),
    )


def _headers(text: DataFrame) -> DataFrame:
    return text.where(F.col("line_no") == 0).select("extract_id", split_csv_line(F.col("line")).alias("_hdr"))


def _records(text: DataFrame) -> DataFrame:
    return text.where((F.col("line_no") > 0) & (F.col("line") != F.lit(""))).select(
        "extract_id", "line_no", split_csv_line(F.col("line")).alias("_fields")
    )


def csv_fields(text: DataFrame) -> DataFrame:
    """One row per record and header position: ``extract_id, line_no, position, header,
    value``. Positions count from 1, as in the delivered layouts."""
    headers = _headers(text).select("extract_id", header_names(F.col("_hdr")).alias("_names"))
    joined = _records(text).join(headers, "extract_id")
    return joined.select(
        "extract_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.posexplode("_names").alias("_i", "header"),
        "_fields",
    ).select(
        "extract_id",
        "line_no",
        (F.col("_i") + 1).cast("int").alias("position"),
        "header",
        F.get(F.col("_fields"), F.col("_i")).alias("value"),
    )


def header_columns(text: DataFrame) -> DataFrame:
    """The header labels of each landed extract as delivered layouts: ``extract_id,
    position, header`` (1-based positions, labels as written)."""
    return _headers(text).select("extract_id", F.posexplode("_hdr").alias("_i", "header")).select(
        "extract_id", (F.col("_i") + 1).cast("int").alias("position"), F.coalesce("header", F.lit("")).alias("header")
    )


def load_journal_records(text: DataFrame, line_block: int = 10_000) -> DataFrame:
    """Landed CSV extracts as journal rows: ``extract_id, row_num`` and the 18 journal fields
    as text.

    Header labels map to canonical names with the conforming rules; a journal field no label
    maps to is NULL and unmapped labels are dropped. ``row_num`` counts records from 1,
    skipping empty lines: it is the line number minus the empty lines before it.

    Header mapping and empty lines go into one small table with a row per block of lines, so
    the text itself takes part in a single join, keyed by extract and block: one huge extract
    still spreads over many tasks.
    """
    # Only the column that wins a name supplies its field, also where a losing column's own
    # label is that name.
    mapping = (
        ranked_columns(header_columns(text))
        .where(F.col("rank") == 1)
        .withColumnRenamed("match", "column_name")
        .groupBy("extract_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("_pos"))
    )
    block = fixed_blocks("line_no", line_block).alias("_block")
    empty = F.when(F.col("line") == F.lit(""), F.col("line_no"))
    earlier = Window.partitionBy("extract_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        text.where(F.col("line_no") > 0)
        .select("extract_id", block, empty.alias("_empty"))
        .groupBy("extract_id", "_block")
        .agg(F.collect_list("_empty").alias("_empties"))
        .withColumn("_earlier", F.coalesce(F.sum(F.size("_empties")).over(earlier), F.lit(0)))
        .join(mapping, "extract_id", "left")
    )
    joined = _records(text).withColumn("_block", fixed_blocks("line_no", line_block)).join(blocks, ["extract_id", "_block"])
    before = F.size(F.filter("_empties", lambda n: n < F.col("line_no"))) + F.col("_earlier")
    joined = joined.withColumn("row_num", (F.col("line_no") - before).cast("long"))
    fields = [
        F.get(F.col("_fields"), F.element_at(F.col("_pos"), F.lit(name)) - 1).alias(FIELD_FOR_NAME[name])
        for name in CANONICAL_NAMES
    ]
    return joined.select("extract_id", "row_num", *fields)
