"""CSV text parsing against Spark's own CSV reader, and landed-extract loading."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerprep.sources.csv_text import csv_fields, header_names, load_journal_records, split_csv_line
from ledgerprep.sources.tables import read_table

# Made-up CSV lines with quoting, doubled quotes, padding and odd widths.
LINES = [
    "a,b,a,,B",
    "1,2,3,4,5",
    '"x,y",z,"he said ""hi""",,',
    " pad , both ,3",
    "",
    ",,,,",
    "1,2,3,4,5,6,7",
    '"",q',
]


def _text(spark, lines, extract_id=7):
    return spark.createDataFrame([(extract_id, i, l) for i, l in enumerate(lines)], "extract_id bigint, line_no int, line string")


def test_split_matches_spark_csv_reader(spark):
    folder = tempfile.mkdtemp(prefix="csvtext-")
    path = os.path.join(folder, "x.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    reader = spark.read.option("header", True).option("escape", '"').csv(path)
    expected_names = reader.columns
    expected = [list(r) for r in reader.collect()]

    text = _text(spark, LINES)
    names = text.where("line_no = 0").select(header_names(split_csv_line(F.col("line"))).alias("n")).collect()[0].n
    assert names == expected_names == ["a0", "b1", "a2", "_c3", "B4"]

    fields = csv_fields(text).groupBy("line_no").agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("v"))
    got = [[c.value for c in r.v] for r in fields.orderBy("line_no").collect()]
    # Spark's reader keeps a quoted empty field as an empty string; here every empty field is NULL.
    normalised = [[None if v == "" else v for v in row] for row in expected]
    assert got == normalised


def test_line_numbers_skip_empty_lines(spark):
    lines = ["Journal Entry Number,Functional Amount,debit", "J1,1.00,x", "", "J1,-1.00,y", ",,", "J2,5"]
    rows = load_journal_records(_text(spark, lines), line_block=2).orderBy("row_num").collect()
    assert [(r.row_num, r.je_number, r.functional_amount) for r in rows] == [
        (1, "J1", "1.00"),
        (2, "J1", "-1.00"),
        (3, None, None),
        (4, "J2", "5"),
    ]
    assert rows[0].business_unit is None


def test_landed_load_matches_csv_scan(spark, sf_small):
    text = read_table(spark, sf_small, "extract_text")
    loaded = load_journal_records(text)
    records = text.where("line_no > 0 AND line <> ''").count()
    assert loaded.count() == records
    assert loaded.select("extract_id", "row_num").distinct().count() == records
    assert csv_fields(text).select("extract_id", "line_no").distinct().count() == records


def _python_records(rows):
    """Every landed record parsed with Python's csv module: {(extract, line_no): fields}."""
    import csv

    out = {}
    for r in rows:
        if r.line_no == 0 or r.line == "":
            continue
        fields = next(csv.reader([r.line], quotechar='"', doublequote=True))
        out[(r.extract_id, r.line_no)] = [f if f != "" else None for f in fields]
    return out


def test_fields_equal_python_csv(spark, sf_small, odd_dir):
    import csv

    for folder in (sf_small, odd_dir):
        text = read_table(spark, folder, "extract_text")
        rows = text.collect()
        records = _python_records(rows)
        widths = {r.extract_id: len(next(csv.reader([r.line]))) for r in rows if r.line_no == 0}
        got = {}
        for r in csv_fields(text).collect():
            got.setdefault((r.extract_id, r.line_no), {})[r.position] = r.value
        assert set(got) == set(records)
        for key, fields in records.items():
            width = widths[key[0]]
            padded = (fields + [None] * width)[:width]
            assert [got[key][p] for p in range(1, width + 1)] == padded, key
