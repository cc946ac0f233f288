"""Reading headed CSV journal extracts from files.

Every field is read as nullable text: no type inference, so ``00042`` and ``1,234.50``
arrive exactly as written and the cleaning rules decide what they mean. Spark's CSV
defaults apply (empty cells are NULL, padding is kept, short rows are padded and long rows
cut); reader options such as ``escape='"'`` or ``multiLine=True`` pass straight through.

Files with different column orders must be read separately and conformed: reading them
together would align columns by position and silently mix fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.functions.text import qcol
from ledgerprep.operators.matching import conform_headers
from ledgerprep.schema import CANONICAL_NAMES, FIELD_FOR_NAME, JOURNAL_FIELDS


def read_csv_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A headed CSV file (or folder of files with one layout) with every column as text."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename a delivered table's columns to the journal columns they match.

    The header labels are matched with the conforming rules (exact name first, then the
    best similarity, one column per name). Only the column names travel to the driver, never
    rows. Journal fields no column supplies are added as NULL text; unmatched columns are
    dropped. The result has the 18 journal fields in journal order.
    """
    spark = df.sparkSession
    layout = spark.createDataFrame(
        [(0, i + 1, name) for i, name in enumerate(df.columns)], "extract_id bigint, position int, header string"
    )
    mapping = {r.position: r.column_name for r in conform_headers(layout).collect()}
    chosen = {}
    for position, name in mapping.items():
        if name in CANONICAL_NAMES and name not in chosen:
            chosen[name] = df.columns[position - 1]
    fields = [
        (qcol(chosen[name]) if name in chosen else F.lit(None).cast("string")).alias(FIELD_FOR_NAME[name])
        for name in CANONICAL_NAMES
    ]
    return df.select(*fields)


def read_journal_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A CSV journal extract as the 18 journal fields, all text, conformed by header."""
    conformed = conform_columns(read_csv_text(spark, path, **options))
    return conformed.select(*JOURNAL_FIELDS)
