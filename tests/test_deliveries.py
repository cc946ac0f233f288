"""Reports over re-delivered files, on small journals with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerprep.operators.missing import fill_fiscal_year
from ledgerprep.plans import deliveries, jobs, journal
from ledgerprep.schema import JOURNAL_FIELDS, JOURNAL_SCHEMA

JAN, FEB = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
EXTRACTS = "extract_id long, file_name string, received_at timestamp, status string"


def _line(extract_id, row_num, je, amount, **fields):
    values = dict.fromkeys(JOURNAL_FIELDS) | {"je_number": je, "functional_amount": amount} | fields
    return {"extract_id": extract_id, "row_num": row_num, "received_at": JAN} | values


@pytest.fixture
def store(spark, tmp_path):
    def write(lines, extracts, text=()):
        spark.createDataFrame(lines, JOURNAL_SCHEMA).write.parquet(f"{tmp_path}/journal_lines.parquet")
        spark.createDataFrame(extracts, EXTRACTS).write.parquet(f"{tmp_path}/ledger_extracts.parquet")
        spark.createDataFrame(text, "extract_id long, line_no int, line string").write.parquet(f"{tmp_path}/extract_text.parquet")
        return str(tmp_path)

    return write


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_totals_and_causes(spark, store):
    # Extract 2 replaces extract 1; extract 9 is unknown.
    folder = store(
        [
            _line(1, 1, "A", "5"),
            _line(2, 1, "A", "3"), _line(2, 2, "A", "-3"),
            _line(2, 3, "B", "4"), _line(2, 3, "B", "4"), _line(2, 4, "B", "-4"),
            _line(2, 5, "c1", "7"), _line(2, 6, " C1 ", "-7"),
            _line(2, 7, "D", "1"), _line(2, 8, "D", "n/a"),
            _line(2, 9, None, "2"),
            _line(9, 1, "E", "6"),
            _line(2, 10, "F", "NaN"),
        ],
        [(1, "a.csv", JAN, "loaded"), (2, "a.csv", FEB, "loaded")],
    )
    d = Decimal
    assert _rows(deliveries.journal_totals_after_merge(spark, folder)) == _rows(
        spark.createDataFrame(
            [("A", d(0)), ("B", d(4)), ("c1", d(7)), (" C1 ", d(-7)), ("D", d(1)), (None, d(2)), ("F", None)],
            "j string, t decimal(18,2)",
        )
    )
    causes = {r.je_number: (r.corrected_total, r.cause) for r in deliveries.imbalance_causes(spark, folder).collect()}
    assert causes == {
        "A": (d(0), "redelivery"),
        "B": (d(0), "repeated_lines"),
        "c1": (d(7), "split_number"),
        " C1 ": (d(-7), "split_number"),
        "D": (d(1), "unreadable_amount"),
        None: (d(2), "unexplained"),
        "E": (d(0), "redelivery"),
        "F": (None, "unreadable_amount"),
    }


def test_rollforward_carries_balances(spark, store):
    account = {"gl_account_number": " 10 ", "functional_currency_code": "usd"}
    folder = store(
        [
            _line(1, 1, "A", "5", effective_date="2024-01-31", **account),
            _line(1, 1, "A", "5", effective_date="2024-01-31", **account),
            _line(1, 2, "A", "1.50", effective_date="03/02/2024", **account),
            _line(1, 3, "A", "2", effective_date="TBD", **account),
            _line(1, 4, "A", "inf", effective_date="2024-04-01", **account),
            _line(1, 5, "A", "Infinity", effective_date="2024-05-01", **account),
            _line(1, 6, "A", "1", effective_date="2024-06-01", **account),
        ],
        [(1, "a.csv", JAN, "loaded")],
    )
    got = {r.month: tuple(r)[3:] for r in deliveries.account_rollforward(spark, folder).collect()}
    d, day = Decimal, lambda m: dt.date(2024, m, 1)
    assert got == {
        None: (d(0), d(2), d(2)),
        day(1): (d(2), d(5), d(7)),
        day(3): (d(7), d("1.5"), d("8.5")),
        day(4): (d("8.5"), d(0), d("8.5")),
        day(5): (d("8.5"), None, None),
        day(6): (None, d(1), None),
    }


def test_changes_between_deliveries(spark, store):
    folder = store(
        [
            _line(1, 1, "A", "5"), _line(1, 1, "A", "5"), _line(1, 2, "B", None), _line(2, 1, "A", "6"), _line(2, 3, "C", None),
            _line(4, 1, "Z", "1"),
        ],
        [(1, "a.csv", JAN, "loaded"), (2, "a.csv", FEB, "loaded"), (3, "a.csv", FEB, "loaded"), (4, "b.csv", JAN, "loaded")],
    )
    assert _rows(deliveries.redelivery_changes(spark, folder)) == sorted(
        [
            (2, 1, 1, "functional_amount", "changed", "5", "6"),
            (2, 1, 2, "je_number", "removed", "B", None),
            (2, 1, 3, "je_number", "added", None, "C"),
            (3, 2, 1, "functional_amount", "removed", "6", None),
            (3, 2, 1, "je_number", "removed", "A", None),
            (3, 2, 3, "je_number", "removed", "C", None),
        ],
        key=repr,
    )


def test_fiscal_year_fill(spark, store):
    cases = [(None, "202403", None, "2024"), (None, "P03", "13/04/2023", "2023"), (None, None, "TBD", None), (" ", "202403", None, " ")]
    lines = [_line(1, i, "A", "1", fiscal_year=y, period=p, effective_date=e) for i, (y, p, e, _) in enumerate(cases)]
    folder = store(lines, [(1, "a.csv", JAN, "loaded")])
    assert _rows(journal.fiscal_year_fill(spark, folder)) == _rows(
        spark.createDataFrame([(1, i, c[3]) for i, c in enumerate(cases)], "e long, r long, y string")
    )
    once = fill_fiscal_year(spark.read.parquet(f"{folder}/journal_lines.parquet"))
    assert _rows(fill_fiscal_year(once)) == _rows(once)


def test_incremental_cleaning_adds_each_extract_once(spark, store, tmp_path):
    header = "Fiscal Year,JE Number,Functional Amount,Functional Currency Code,Effective Date"
    folder = store(
        [_line(1, 1, "A", "5", functional_currency_code="USD")],
        [(1, "a.csv", JAN, "loaded"), (2, "b.csv", FEB, "landed"), (3, "c.csv", FEB, "loaded")],
        [(2, 0, header), (2, 1, "2024,B,1234.5,,2024-02-03"), (2, 2, ""), (2, 3, ",,,,"), (2, 4, "2024,B,x,USD,"), (3, 0, header), (3, 1, "2024,C,1,EUR,")],
    )
    for _ in range(2):
        got = jobs.incremental_cleaning_run(spark, folder, str(tmp_path / "out"))
        assert _rows(got.select("extract_id", "row_num", "received_at", "period", "functional_amount", "functional_currency_code", "source")) == [
            (2, 1, FEB, dt.date(2024, 2, 1), "1,234.50", "USD", "Unknown"),
            (2, 3, FEB, None, "0.00", "USD", "Unknown"),
        ]
    assert spark.read.parquet(str(tmp_path / "out" / "journal")).count() == 2
