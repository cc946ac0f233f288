"""Totals under re-deliveries against replaying the deliveries one by one."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerprep.operators.audit import journal_totals, line_money
from ledgerprep.operators.deliveries import counting_lines
from ledgerprep.sources.tables import journal_lines, read_table
from ledgerprep.streaming import delivery_totals
from ledgerprep.streaming.jobs import run_until_caught_up
from ledgerprep.streaming.sources import delivery_arrivals, journal_arrivals


def total(amounts: list) -> Decimal | None:
    return None if None in amounts else sum(amounts, Decimal(0))


def replayed(lines, extracts) -> dict:
    """After each delivery, the lines that stand of every journal it touches."""
    brought = defaultdict(list)
    for r in lines.select("extract_id", "je_number", line_money(lines).alias("money")).collect():
        brought[r.extract_id].append((r.je_number, r.money))
    standing, result = {}, {}
    for e in sorted(extracts.collect(), key=lambda e: (e.received_at, e.extract_id)):
        touched = {j for j, _ in [*brought[e.extract_id], *standing.get(e.file_name, [])]}
        standing[e.file_name] = brought[e.extract_id]
        amounts = defaultdict(list)
        for rows in standing.values():
            for journal, money in rows:
                if journal in touched:
                    amounts[journal].append(money)
        result |= {(e.extract_id, j): (len(amounts[j]), total(amounts[j])) for j in touched}
    return result


def run(spark, folder, out):
    lines = journal_arrivals(spark, os.path.join(folder, "lines"), 1)
    deliveries = delivery_arrivals(spark, os.path.join(folder, "deliveries"), 1)
    run_until_caught_up(delivery_totals.start_totals_by_delivery(lines, deliveries, out))


def results(spark, out):
    rows = delivery_totals.totals_by_delivery_table(spark, out).collect()
    got = {(r.extract_id, r.je_number): (r.n_lines, r.total_amount) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("seed", [None, 1])
def test_equals_a_replay_in_any_order_of_arrival(spark, odd_dir, seed):
    lines = journal_lines(spark, odd_dir)
    names = F.concat(F.lit("file"), F.col("extract_id") % 5)  # made up, so that most files come several times
    extracts = read_table(spark, odd_dir, "ledger_extracts").select("extract_id", names.alias("file_name"), "received_at").distinct()
    order = [r.extract_id for r in extracts.orderBy("received_at", "extract_id").collect()]
    of_lines, of_deliveries = order[:], order[:]
    if seed is not None:
        random.Random(seed).shuffle(of_lines)
        random.Random(seed + 1).shuffle(of_deliveries)
    folder, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="totals-")
    size = -(-len(order) // 3)
    for i in range(3):
        part = slice(i * size, (i + 1) * size)
        lines.where(F.col("extract_id").isin(of_lines[part])).coalesce(1).write.parquet(f"{folder}/lines/{i}")
        extracts.where(F.col("extract_id").isin(of_deliveries[part])).coalesce(1).write.parquet(f"{folder}/deliveries/{i}")
        if i == 1:
            run(spark, folder, out)
    run(spark, folder, out)
    run(spark, folder, out)  # nothing new: nothing may change
    assert results(spark, out) == replayed(lines, extracts)
    current = {r.je_number: r.total_amount for r in delivery_totals.current_totals_table(spark, out).collect()}
    assert current == {r.je_number: r.total_amount for r in journal_totals(counting_lines(lines, extracts)).collect()}
