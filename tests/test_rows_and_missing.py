"""Empty rows, required fields, critical gaps and the missing-value rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ledgerprep.operators import missing, rows
from ledgerprep.schema import JOURNAL_COLUMNS, JOURNAL_SCHEMA
from ledgerprep.sources.tables import journal_lines


def _lines(spark, records):
    """Journal rows from dicts of the fields that are set; everything else NULL."""
    data = [tuple(r.get(c) for c in JOURNAL_COLUMNS) for r in records]
    return spark.createDataFrame(data, JOURNAL_SCHEMA)


def test_blank_rules(spark):
    df = _lines(
        spark,
        [
            {"extract_id": 1, "row_num": 1},
            {"extract_id": 1, "row_num": 2, "source": "   "},
            {"extract_id": 1, "row_num": 3, "source": "\t"},
            {"extract_id": 1, "row_num": 4, "source": "\u00a0"},
            {"extract_id": 1, "row_num": 5, "source": "\u3000"},
            {"extract_id": 1, "row_num": 6, "source": ""},
            {"extract_id": 1, "row_num": 7, "je_number": "JE1"},
        ],
    )
    flagged = {r.row_num: r.is_empty_row for r in rows.flag_empty_rows(df).collect()}
    assert flagged == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True, 7: False}
    assert sorted(r.row_num for r in rows.drop_empty_rows(df).collect()) == [3, 4, 5, 7]


def test_drop_plus_flag_is_input(spark, odd_dir):
    lines = journal_lines(spark, odd_dir)
    kept = rows.drop_empty_rows(lines)
    flagged = rows.flag_empty_rows(lines).where("is_empty_row").drop("is_empty_row")
    assert kept.unionByName(flagged).exceptAll(lines).count() == 0
    assert lines.exceptAll(kept.unionByName(flagged)).count() == 0


def test_require_columns(spark):
    df = _lines(
        spark,
        [
            {"row_num": 1, "fiscal_year": "2024", "business_unit": "BU1", "je_number": "J", "je_line_number": "1", "gl_account_number": "1"},
            {"row_num": 2, "fiscal_year": " ", "business_unit": "BU1", "je_number": "J", "je_line_number": "1", "gl_account_number": "1"},
            {"row_num": 3},
        ],
    )
    assert [r.row_num for r in rows.require_columns(df).collect()] == [1]
    assert rows.require_columns(df, []).count() == 3
    assert rows.require_columns(df, ["no_such_column"]).count() == 3
    assert [r.row_num for r in rows.require_columns(df, ["fiscal_year", "nope"]).collect()] == [1]
    with pytest.raises(ValueError):
        rows.skip_empty_rows(df, mode="sideways")


def test_missing_critical_names_fields(spark):
    df = _lines(
        spark,
        [
            {"row_num": 1, "business_unit": None, "je_number": "J", "effective_date": None, "gl_account_number": "1"},
            {"row_num": 2, "business_unit": " ", "je_number": "J", "effective_date": "x", "gl_account_number": "1"},
        ],
    )
    out = rows.missing_critical_rows(df).select("row_num", "missing_columns").collect()
    assert [tuple(r) for r in out] == [(1, "business_unit,effective_date")]


def test_currency_rules(spark):
    several = _lines(spark, [{"row_num": 1, "functional_currency_code": "USD"}, {"row_num": 2}, {"row_num": 3, "functional_currency_code": "usd"}])
    single = _lines(spark, [{"row_num": 1, "functional_currency_code": "USD"}, {"row_num": 2}])
    none = _lines(spark, [{"row_num": 1}, {"row_num": 2}])

    def codes(df):
        return [r.functional_currency_code for r in df.orderBy("row_num").collect()]

    assert codes(missing.fill_single_currency(single)) == ["USD", "USD"]
    assert codes(missing.fill_single_currency(several)) == ["USD", None, "usd"]
    assert codes(missing.flag_unmapped_currency(several)) == ["USD", "CHECK_BU_MAPPING", "usd"]
    assert codes(missing.flag_unmapped_currency(single)) == ["USD", None]
    assert codes(missing.flag_unmapped_currency(none)) == ["CHECK_BU_MAPPING", "CHECK_BU_MAPPING"]
    assert codes(missing.flag_unmapped_currency(several.drop("business_unit"))) == ["USD", None, "usd"]


def test_derive_period_and_entry_date(spark):
    df = _lines(
        spark,
        [
            {"row_num": 1, "period": None, "effective_date": "03/15/2024", "entry_date": "2024-03-20"},
            {"row_num": 2, "period": "", "effective_date": "2024-03-15", "entry_date": "03/20/2024"},
            {"row_num": 3, "period": None, "effective_date": "n/a", "entry_date": None},
        ],
    )
    out = missing.cast_entry_date(missing.derive_period(df)).orderBy("row_num").collect()
    assert [(r.period, r.effective_date, r.entry_date) for r in out] == [
        ("202403", "03/15/2024", dt.date(2024, 3, 20)),
        ("", "2024-03-15", None),
        (None, "n/a", None),
    ]


def test_fill_unknown_keeps_blank(spark):
    df = _lines(spark, [{"row_num": 1, "source": None, "preparer_id": " "}])
    r = missing.fill_unknown(df).collect()[0]
    assert (r.source, r.preparer_id) == ("Unknown", " ")


def test_handle_missing_is_idempotent(spark, odd_dir):
    once = missing.handle_missing(journal_lines(spark, odd_dir))
    twice = missing.handle_missing(once)
    assert once.columns == list(JOURNAL_COLUMNS)
    assert once.count() == journal_lines(spark, odd_dir).count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert dict(once.dtypes)["functional_amount"] == "double"
    assert dict(once.dtypes)["entry_date"] == "date"


def test_currency_rule_is_a_scalar_subquery(spark, sf_tiny):
    plan = missing.fill_currency(journal_lines(spark, sf_tiny))._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_skip_empty_rows_modes(spark):
    df = _lines(spark, [{"row_num": 1}, {"row_num": 2, "je_number": "J", "fiscal_year": " "}])
    assert [r.row_num for r in rows.skip_empty_rows(df).collect()] == [2]
    assert [r.is_empty_row for r in rows.skip_empty_rows(df, mode="flag").orderBy("row_num").collect()] == [True, False]
    assert rows.skip_empty_rows(df, ["je_number"], mode="strict").count() == 1
    assert rows.skip_empty_rows(df, ["fiscal_year"], mode="strict").count() == 0
    assert rows.skip_empty_rows(df, None, mode="strict").count() == 2


def test_repeated_once_moves_only_repeated_lines(spark, tmp_path):
    given = [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, None, "d"), (2, None, "d"), (3, None, "e")]
    spark.createDataFrame(given, "extract_id long, row_num long, text string").write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    repeated = spark.createDataFrame([(1, 1), (2, None)], "extract_id long, row_num long")
    once = rows.repeated_once(lines, repeated)
    assert Counter(tuple(r) for r in once.collect()) == Counter(set(given))
    single = once._jdf.queryExecution().sparkPlan().children().head().toString()
    assert "LeftAnti" in single and "BroadcastHashJoin" in single and "Aggregate" not in single
