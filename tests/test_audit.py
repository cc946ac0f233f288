"""Findings reports: exact balances, null profiles and row counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerprep.operators import audit
from ledgerprep.schema import JOURNAL_COLUMNS, JOURNAL_SCHEMA
from ledgerprep.sources.tables import journal_lines

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity")


def _lines(spark, records):
    data = [tuple(r.get(c) for c in JOURNAL_COLUMNS) for r in records]
    return spark.createDataFrame(data, JOURNAL_SCHEMA)


def _python_money(text):
    """Brute-force line amount: number text to double, shortest repr, half-up to cents."""
    t = text.strip(" ") if text is not None else None
    value = float(t) if t is not None and NUMBER.fullmatch(t) else 0.0
    if value != value or value in (float("inf"), float("-inf")):
        return None
    cents = Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return cents if abs(cents) < Decimal(10) ** 16 else None


def test_exact_balance(spark):
    df = _lines(
        spark,
        [
            {"row_num": 1, "je_number": "A", "functional_amount": "0.1"},
            {"row_num": 2, "je_number": "A", "functional_amount": "0.2"},
            {"row_num": 3, "je_number": "A", "functional_amount": "-0.3"},
            {"row_num": 4, "je_number": "B", "functional_amount": "NaN"},
            {"row_num": 5, "je_number": "B", "functional_amount": "1"},
            {"row_num": 6, "je_number": None, "functional_amount": "5"},
            {"row_num": 7, "je_number": "C", "functional_amount": "1,000.00"},
        ],
    )
    totals = {r.je_number: r.total_amount for r in audit.journal_totals(df).collect()}
    assert totals == {"A": Decimal("0.00"), "B": None, None: Decimal("5.00"), "C": Decimal("0.00")}
    assert {r.je_number for r in audit.imbalanced_journals(df).collect()} == {"B", None}
    assert audit.imbalance_count(df).collect()[0].n_journals == 2


def test_totals_match_python_on_odd_rows(spark, odd_dir):
    lines = journal_lines(spark, odd_dir)
    expected_sum = defaultdict(Decimal)
    poisoned = set()
    for r in lines.select("je_number", "functional_amount").collect():
        m = _python_money(r.functional_amount)
        if m is None:
            poisoned.add(r.je_number)
        else:
            expected_sum[r.je_number] += m
    got = {r.je_number: r.total_amount for r in audit.journal_totals(lines).collect()}
    assert set(got) == set(expected_sum) | poisoned
    for key, total in got.items():
        if key in poisoned or abs(expected_sum[key]) >= Decimal(10) ** 16:
            assert total is None, key
        else:
            assert total == expected_sum[key], key


def test_totals_ignore_partitioning(spark, sf_small):
    lines = journal_lines(spark, sf_small)
    a = audit.imbalanced_journals(lines)
    b = audit.imbalanced_journals(lines.repartition(13, "row_num"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_critical_report_absent_fiscal_year(spark):
    df = _lines(spark, [{"row_num": 1, "business_unit": None}, {"row_num": 2, "business_unit": "BU"}]).drop("fiscal_year")
    got = {(r.column_name, r.issue): r.n_rows for r in audit.critical_field_report(df).collect()}
    assert got == {
        ("business_unit", "null"): 1,
        ("je_number", "null"): 2,
        ("effective_date", "null"): 2,
        ("gl_account_number", "null"): 2,
        ("fiscal_year", "column_absent"): 2,
    }


def test_row_count_laws(spark, odd_dir):
    r = audit.row_count_audit(journal_lines(spark, odd_dir)).collect()[0]
    assert r.rows_kept + r.rows_flagged == r.rows_in and r.rows_strict <= r.rows_kept
    for e in audit.row_count_audit_by_extract(journal_lines(spark, odd_dir)).collect():
        assert e.rows_kept + e.rows_flagged == e.rows_in and e.rows_strict <= e.rows_kept


def test_audits_scan_once(spark, sf_tiny):
    for df in (audit.row_count_audit(journal_lines(spark, sf_tiny)), audit.null_profile(journal_lines(spark, sf_tiny))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1, plan


def test_journal_totals_prune_columns(spark, sf_tiny):
    plan = audit.journal_totals(journal_lines(spark, sf_tiny))._jdf.queryExecution().executedPlan().toString()
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {"je_number", "functional_amount"}


def test_quarantine_partitions_kept_rows(spark, odd_dir):
    lines = journal_lines(spark, odd_dir)
    judged = audit.with_quarantine_reasons(lines)
    kept = audit.drop_empty_rows(lines).count()
    assert judged.count() == kept
    allowed = ["missing_critical", "bad_amount", "bad_date"]
    for r in judged.where("size(reasons) > 0").select("reasons").distinct().collect():
        assert r.reasons == [x for x in allowed if x in r.reasons]


def test_reports_from_shared_counts(spark, odd_dir):
    lines = journal_lines(spark, odd_dir)
    counts = audit.null_counts(lines)
    assert sorted(audit.null_profile_from_counts(counts).collect()) == sorted(audit.null_profile(lines).collect())
    shared = audit.critical_report_from_counts(counts, lines.columns)
    assert sorted(shared.collect()) == sorted(audit.critical_field_report(lines).collect())
    no_year = lines.drop("fiscal_year")
    shared = audit.critical_report_from_counts(audit.null_counts(no_year), no_year.columns)
    assert sorted(shared.collect()) == sorted(audit.critical_field_report(no_year).collect())


def test_quarantine_reasons_equal_python(spark, odd_dir):
    import math

    from datecheck import parse as python_date

    lines = journal_lines(spark, odd_dir)
    expected = Counter()
    fields = ["fiscal_year", "business_unit", "je_number", "period", "effective_date", "source",
              "gl_account_number", "gl_account_name", "functional_amount", "functional_currency_code",
              "je_description", "preparer_id", "entry_date", "je_line_number", "je_line_description",
              "user_defined_field_1", "user_defined_field_2", "user_defined_field_3"]
    for r in lines.collect():
        if all(r[f] is None or r[f].strip(" ") == "" for f in fields):
            continue
        reasons = []
        if any(r[f] is None for f in ("business_unit", "je_number", "effective_date", "gl_account_number")):
            reasons.append("missing_critical")
        amount = r.functional_amount
        text = amount.strip(" ") if amount is not None else ""
        if text and not NUMBER.fullmatch(text):
            reasons.append("bad_amount")
        elif text and not math.isfinite(float(text)):
            reasons.append("bad_amount")
        date_text = r.effective_date
        if date_text is not None and date_text.strip(" ") != "" and python_date(date_text) is None:
            reasons.append("bad_date")
        if reasons:
            expected[(r.extract_id, r.row_num, tuple(reasons))] += 1
    got = Counter((r.extract_id, r.row_num, tuple(r.reasons)) for r in audit.quarantine_bad_lines(lines).collect())
    assert got == expected


def test_late_lines(spark):
    rows = [
        (1, 1, "J1", "2024-01-01", "2024-03-01 00:30:00"),
        (1, 2, "J1", "01/02/2024", "2024-03-01 00:30:00"),
        (1, 3, "J2", "unknown", "2024-03-01 00:30:00"),
        (1, 4, "J2", "2023-12-31", "2024-02-29 23:59:59"),
    ]
    lines = spark.createDataFrame(rows, "extract_id long, row_num long, je_number string, effective_date string, received_at string")
    late = audit.late_lines(lines.withColumn("received_at", F.to_timestamp("received_at"))).collect()
    got = {(r.row_num, str(r.effective_date), str(r.received_day), r.lag_days) for r in late}
    assert got == {(1, "2024-01-01", "2024-03-01", 60), (4, "2023-12-31", "2024-02-29", 60)}
