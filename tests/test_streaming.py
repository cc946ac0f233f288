"""Streaming jobs: restarting after a stop loses nothing and repeats nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerprep.operators import audit, keyed
from ledgerprep.operators.missing import clean_lines
from ledgerprep.sources.tables import journal_lines, read_table
from ledgerprep.streaming import jobs as stream
from ledgerprep.streaming.sources import journal_arrivals, request_arrivals


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def two_deliveries(spark, odd_dir):
    """The odd journal split into two landings: early extracts first, the rest later."""
    lines = journal_lines(spark, odd_dir)
    ids = sorted(r.extract_id for r in lines.select("extract_id").distinct().collect())
    first, second = ids[: len(ids) // 2], ids[len(ids) // 2 :]
    root = tempfile.mkdtemp(prefix="landing-")
    return lines, root, [lines.where(F.col("extract_id").isin(first)), lines.where(F.col("extract_id").isin(second))]


def _land(part, root, name):
    part.write.parquet(os.path.join(root, name))


def _run_in_two_steps(spark, start, two_deliveries):
    lines, _, parts = two_deliveries
    root = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(parts[0], root, "a")
    stream.run_until_caught_up(start(journal_arrivals(spark, root, 1), out))
    _land(parts[1], root, "b")
    stream.run_until_caught_up(start(journal_arrivals(spark, root, 1), out))
    # A restart with nothing new must change nothing.
    stream.run_until_caught_up(start(journal_arrivals(spark, root, 1), out))
    return lines, out


def test_journal_totals_resume(spark, two_deliveries):
    lines, out = _run_in_two_steps(spark, stream.start_journal_totals, two_deliveries)
    assert _rows(stream.journal_totals_table(spark, out)) == _rows(audit.journal_totals(lines))


def test_missing_critical_rows_resume(spark, two_deliveries):
    lines, out = _run_in_two_steps(spark, stream.start_missing_critical_rows, two_deliveries)
    assert _rows(stream.sink_table(spark, out)) == _rows(audit.missing_critical_lines(lines))


def test_row_count_audit_resume(spark, two_deliveries):
    lines, out = _run_in_two_steps(spark, stream.start_row_count_audit, two_deliveries)
    assert _rows(stream.row_count_audit_table(spark, out)) == _rows(audit.row_count_audit_by_extract(lines))


def test_daily_counts_resume(spark, two_deliveries):
    lines, out = _run_in_two_steps(spark, stream.start_daily_line_counts, two_deliveries)
    got = {r.window_start.date(): (r.n_lines, r.n_extracts) for r in stream.daily_line_counts_table(spark, out).collect()}
    by_day = lines.groupBy(F.to_date("received_at").alias("d")).agg(F.count("*").alias("n"), F.countDistinct("extract_id").alias("e"))
    assert got == {r.d: (r.n, r.e) for r in by_day.collect()}


def test_ingest_resume(spark, two_deliveries):
    lines, out = _run_in_two_steps(spark, stream.start_extract_ingest, two_deliveries)
    assert _rows(stream.sink_table(spark, out)) == _rows(clean_lines(lines))


def test_imbalance_alerts_final_day_equals_totals(spark, two_deliveries):
    lines, out = _run_in_two_steps(spark, stream.start_imbalance_alerts, two_deliveries)
    alerts = stream.imbalance_alerts_table(spark, out)
    last = alerts.groupBy("je_number").agg(F.max_by("total_amount", "day").alias("t"), F.max("day").alias("d"))
    last_touch = lines.groupBy("je_number").agg(F.max(stream.arrival_day(F.col("received_at"))).alias("d"))
    final = audit.imbalanced_journals(lines)
    # Every journal out of balance at the end is alerted on its last arrival day with its final total.
    expected = {(r.je_number, r.total_amount) for r in final.collect()}
    on = last["je_number"].eqNullSafe(last_touch["je_number"]) & (last["d"] == last_touch["d"])
    got = {(r.je_number, r.t) for r in last.join(last_touch, on).select(last["je_number"], "t").collect()}
    assert expected <= got


def test_catalog_requests_in_seq_order_despite_late_arrival(spark, odd_dir):
    cat = read_table(spark, odd_dir, "account_catalog").select("name", "description")
    req = read_table(spark, odd_dir, "catalog_requests").select("seq", "action", "name", "description", "sent_at")
    root = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    # Deliver the later half of the sequence first, then the earlier half.
    median = sorted(r.seq for r in req.select("seq").collect())[req.count() // 2]
    req.where(F.col("seq") >= median).write.parquet(os.path.join(root, "a"))
    stream.run_until_caught_up(stream.start_catalog_requests(request_arrivals(spark, root, 1), cat, out))
    req.where(F.col("seq") < median).write.parquet(os.path.join(root, "b"))
    stream.run_until_caught_up(stream.start_catalog_requests(request_arrivals(spark, root, 1), cat, out))
    expected = keyed.replay_with_state(cat, req.drop("sent_at"))
    assert _rows(stream.catalog_request_statuses(spark, out)) == _rows(expected.drop("present_after"))
    assert _rows(stream.catalog_state(spark, out)) == _rows(keyed.catalog_after_replay(cat, expected))


def test_snapshots_do_not_change_results(spark, two_deliveries, monkeypatch):
    monkeypatch.setattr(stream, "SNAPSHOT_EVERY", 2)
    lines, out = _run_in_two_steps(spark, stream.start_journal_totals, two_deliveries)
    assert os.path.isdir(out + "/table_snapshots")
    assert _rows(stream.journal_totals_table(spark, out)) == _rows(audit.journal_totals(lines))
    lines, out = _run_in_two_steps(spark, stream.start_daily_line_counts, two_deliveries)
    assert stream.daily_line_counts_table(spark, out).count() == lines.select(F.to_date("received_at")).distinct().count()


def test_catalog_snapshots_do_not_change_results(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(stream, "SNAPSHOT_EVERY", 2)
    cat = read_table(spark, odd_dir, "account_catalog").select("name", "description")
    req = read_table(spark, odd_dir, "catalog_requests").select("seq", "action", "name", "description", "sent_at")
    root = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    ordered = sorted(r.seq for r in req.select("seq").collect())
    cuts = [ordered[len(ordered) * k // 6] for k in range(1, 6)]
    # Six deliveries, the last one holding the earliest requests (a late file).
    bounds = [None] + cuts + [None]
    parts = [(bounds[i], bounds[i + 1]) for i in range(6)]
    for i, (lo, hi) in enumerate(parts[1:] + parts[:1]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") >= lo)
        if hi is not None:
            cond = cond & (F.col("seq") < hi)
        req.where(cond).write.parquet(os.path.join(root, f"part{i}"))
        stream.run_until_caught_up(stream.start_catalog_requests(request_arrivals(spark, root, 1), cat, out))
    expected = keyed.replay_requests(cat, req.drop("sent_at"))
    assert _rows(stream.catalog_request_statuses(spark, out)) == _rows(expected)


def test_alerts_are_emitted_once_per_completed_day(spark, odd_dir):
    lines = journal_lines(spark, odd_dir)
    days = sorted({r.d for r in lines.select(F.to_date("received_at").alias("d")).distinct().collect()})
    root = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    # Deliver in arrival order, three days at a time, restarting the stream after each.
    for i in range(0, len(days), 3):
        part = lines.where(F.to_date("received_at").isin(days[i : i + 3]))
        part.write.parquet(os.path.join(root, f"part{i:04d}"))
        stream.run_until_caught_up(stream.start_imbalance_alerts(journal_arrivals(spark, root, 1), out))
    table = stream.imbalance_alerts_table(spark, out)
    emitted = stream.emitted_alerts(spark, out)
    last_day = table.select(F.max("day")).collect()[0][0]
    assert _rows(emitted) == _rows(table.where(F.col("day") < last_day))


def test_every_completed_day_is_reported_whatever_lands_first(spark, odd_dir):
    lines = journal_lines(spark, odd_dir)
    days = sorted({r.d for r in lines.select(F.to_date("received_at").alias("d")).distinct().collect()})
    root, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    half = len(days) // 2
    for i, part in enumerate([days[half:], days[:half]]):
        lines.where(F.to_date("received_at").isin(part)).coalesce(1).write.parquet(os.path.join(root, str(i)))
        stream.run_until_caught_up(stream.start_imbalance_alerts(journal_arrivals(spark, root, 1), out))
    table, emitted = stream.imbalance_alerts_table(spark, out), stream.emitted_alerts(spark, out)
    assert _rows(emitted.select("day", "je_number").where(F.col("day") < days[half])) == _rows(
        table.select("day", "je_number").where(F.col("day") < days[half])
    )
    assert {r.day for r in emitted.collect()} == {r.day for r in table.collect()} - {days[-1]}


def test_stream_tables_equal_reference_sql(spark, odd_dir):
    """The daily tables of the streaming jobs equal their reference SQL over the whole input."""
    import duckdb

    from ledgerprep.plans.sql import reference_sql

    lines = journal_lines(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="landing-")
    lines.write.parquet(os.path.join(root, "all"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW journal_lines AS SELECT * FROM read_parquet('{odd_dir}/journal_lines.parquet')")
    for start, table, sql in (
        (stream.start_daily_line_counts, stream.daily_line_counts_table, "daily_line_counts"),
        (stream.start_imbalance_alerts, stream.imbalance_alerts_table, "daily_imbalance_alerts"),
    ):
        out = tempfile.mkdtemp(prefix="stream-out-")
        stream.run_until_caught_up(start(journal_arrivals(spark, root, 1), out))
        got = _rows(table(spark, out))
        want = Counter(tuple(r) for r in con.execute(reference_sql(sql)).fetchall())
        assert got == want, sql


def test_streams_over_a_file_without_rows_give_empty_tables(spark, odd_dir):
    root, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    journal_lines(spark, odd_dir).limit(0).write.parquet(os.path.join(root, "none"))
    for start, table in (
        (stream.start_journal_totals, stream.journal_totals_table),
        (stream.start_imbalance_alerts, stream.imbalance_alerts_table),
        (stream.start_extract_ingest, stream.sink_table),
    ):
        folder = os.path.join(out, start.__name__)
        stream.run_until_caught_up(start(journal_arrivals(spark, root), folder))
        assert table(spark, folder).count() == 0
