"""Mixed-format date reading and ISO entry dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from datecheck import parse as python_parse
from ledgerprep.functions.dates import iso_date, parse_mixed_date
from ledgerprep.operators.dates import extract_date_orders, normalise_date_columns, parse_dates, parse_dates_by_extract
from ledgerprep.sources.tables import journal_lines

D = dt.date

CASES = [
    ("2024-03-15", D(2024, 3, 15)),
    ("15-Mar-2024", D(2024, 3, 15)),
    ("20240315", D(2024, 3, 15)),
    ("posted on 2024-03-15 by ap", D(2024, 3, 15)),
    ("2024-03-15T23:30:00-08:00", D(2024, 3, 15)),
    ("03/04/2024", D(2024, 3, 4)),
    ("13/04/2024", D(2024, 4, 13)),
    ("March 5th, 2024", D(2024, 3, 5)),
    ("3/5/99", D(1999, 3, 5)),
    ("3/5/70", D(1970, 3, 5)),
    ("2024-03", D(2024, 3, 1)),
    ("P3", None),
    ("FY2024", None),
    ("Q1 2024", None),
    ("202403", D(2024, 3, 1)),
    ("201203", D(2012, 3, 1)),
    ("02/30/2024", None),
    ("45366", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("9" * 20, None),
    ("2024-02-30", None),
    ("00/00/0000", None),
    ("03/2024", D(2024, 3, 1)),
    ("Mar 2024", D(2024, 3, 1)),
    ("FY24 P03", None),
    ("31/04/2024", None),
    ("31 Feb 2024", None),
    ("Jun 28th, 2022", D(2022, 6, 28)),
    ("5/2/24", D(2024, 5, 2)),
    ("2023-11-29 15:01:00", D(2023, 11, 29)),
    ("15 MARCH 2024", D(2024, 3, 15)),
    ("1-jan-00", D(2000, 1, 1)),
    ("0000-01-01", None),
]


def test_parse_mixed_date_cases(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(CASES)], "i int, raw string")
    got = {r.i: r.d for r in df.select("i", parse_mixed_date(F.col("raw")).alias("d")).collect()}
    for i, (raw, expected) in enumerate(CASES):
        assert got[i] == expected, raw


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_never_raises(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(raw,) for raw, _ in CASES], "raw string")
        assert len(df.select(parse_mixed_date(F.col("raw"))).collect()) == len(CASES)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_matches_python_rule_on_journal_text(spark, sf_small, odd_dir):
    """Every distinct date-like text in the journal reads the same as the plain-Python rule."""
    for folder in (sf_small, odd_dir):
        lines = journal_lines(spark, folder)
        texts = (
            lines.select(F.col("effective_date").alias("t"))
            .union(lines.select(F.col("period").alias("t")))
            .union(lines.select(F.col("entry_date").alias("t")))
            .distinct()
        )
        rows = texts.select("t", parse_mixed_date(F.col("t")).alias("d")).collect()
        mismatches = [(r.t, r.d, python_parse(r.t)) for r in rows if r.d != python_parse(r.t)]
        assert not mismatches, mismatches[:10]


def test_date_columns_pass_through(spark):
    df = spark.createDataFrame([(D(2024, 3, 15), "2024-03")], "period date, entry_date string")
    out = normalise_date_columns(df)
    assert out.collect()[0] == (D(2024, 3, 15), D(2024, 3, 1))
    again = normalise_date_columns(out)
    assert again.collect() == out.collect()


ISO = [
    ("2024-03-15", D(2024, 3, 15)),
    (" 2024-3-5 ", D(2024, 3, 5)),
    ("2024-03-15 10:00:00", D(2024, 3, 15)),
    ("2024-03-15T10:00", D(2024, 3, 15)),
    ("03/15/2024", None),
    ("2024-02-30", None),
    ("n/a", None),
    ("45366", None),
    ("", None),
    (None, None),
    ("2024-03-15x", None),
]


def test_iso_date(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(ISO)], "i int, raw string")
    got = {r.i: r.d for r in df.select("i", iso_date(F.col("raw")).alias("d")).collect()}
    for i, (raw, expected) in enumerate(ISO):
        assert got[i] == expected, raw


def test_date_parsing_plan_has_no_python(spark, sf_tiny):
    plan = (
        journal_lines(spark, sf_tiny)
        .select(parse_mixed_date(F.col("effective_date")))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dates_follow_the_order_of_their_extract(spark):
    rows = [
        (1, 1, "13/04/2024"), (1, 2, "03/04/2024"), (1, 3, "booked 3.4.24"), (1, 4, "2024-03-04"), (1, 5, "4 Mar 2024"), (1, 6, "x"),
        (2, 1, "04/13/2024"), (2, 2, "04/13/2024"), (2, 3, "13/04/2024"), (2, 4, "03/04/2024"),  # a tie
        (3, 1, "04/13/2024"), (3, 1, "04/13/2024"), (3, 1, "04/13/2024"), (3, 2, "13-04-2024"), (3, 3, "14-04-2024"), (3, 4, "03/04/2024"),
        (4, 1, "05/05/2024"), (4, 2, None), (4, 3, "99/99/2024"), (4, 4, "01/02/2003"),
    ]
    rows[6:8] = [(2, 1, "04/13/2024")]
    got = parse_dates_by_extract(spark.createDataFrame(rows, "extract_id long, row_num long, effective_date string")).collect()
    assert len(got) == len(rows)
    read = {(r.extract_id, r.row_num): r.parsed_date and r.parsed_date.isoformat() for r in got}
    assert read == {
        (1, 1): "2024-04-13", (1, 2): "2024-04-03", (1, 3): "2024-04-03", (1, 4): "2024-03-04", (1, 5): "2024-03-04", (1, 6): None,
        (2, 1): "2024-04-13", (2, 3): "2024-04-13", (2, 4): "2024-03-04",
        (3, 1): "2024-04-13", (3, 2): "2024-04-13", (3, 3): "2024-04-14", (3, 4): "2024-04-03",
        (4, 1): "2024-05-05", (4, 2): None, (4, 3): None, (4, 4): "2003-01-02",
    }


def test_without_day_first_extracts_dates_stay_the_same(spark, sf_tiny):
    lines = journal_lines(spark, sf_tiny)
    day_first = {r.extract_id for r in extract_date_orders(lines).collect()}
    rows = parse_dates(parse_dates_by_extract(lines), output="plain").select("extract_id", "effective_date", "parsed_date", "plain").collect()
    assert len(rows) == lines.count()
    changed = {r.extract_id for r in rows if r.parsed_date != r.plain}
    assert changed <= day_first
    assert all((r.parsed_date is None) == (r.plain is None) for r in rows)
