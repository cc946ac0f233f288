"""Cancelling journals against trying every set of two to four."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ledgerprep.operators.audit import journal_totals
from ledgerprep.operators.cancelling import cancelling_journals
from ledgerprep.sources.tables import journal_lines


def smallest_sets(totals: dict) -> dict:
    """The size of each journal's smallest set that adds up to zero."""
    sizes, named = {}, {}
    for name, total in totals.items():
        named.setdefault(int(total * 100), []).append(name)
    cents = {name: int(total * 100) for name, total in totals.items()}
    for size in (2, 3, 4):
        for members in combinations(totals, size - 1):
            for last in named.get(-sum(cents[m] for m in members), []):
                if last not in members:
                    for m in (*members, last):
                        sizes.setdefault(m, size)
    return sizes


def check(lines):
    totals = {}
    for r in journal_totals(lines.dropDuplicates(["extract_id", "row_num"]), ["extract_id", "je_number"]).collect():
        if r.total_amount:
            totals.setdefault(r.extract_id, {})[r.je_number] = r.total_amount
    expected = {(e, j): size for e, journals in totals.items() for j, size in smallest_sets(journals).items()}
    rows = cancelling_journals(lines).collect()
    assert {(r.extract_id, r.je_number): r.set_size for r in rows} == expected
    assert len(rows) == len(expected)
    for r in rows:
        members = {r.je_number, *r.partners}
        assert len(members) == r.set_size == len(r.partners) + 1
        assert sum(totals[r.extract_id][m] for m in members) == 0
        assert totals[r.extract_id][r.je_number] == r.total_amount
    return expected


@pytest.mark.parametrize("span", [6, 30, 2000])
def test_equals_trying_every_set(spark, span):
    pick = random.Random(span)
    rows = []
    for extract in range(8):
        for journal in range(pick.choice([3, 12, 25])):
            name = None if journal == 0 else f"J{journal}"
            rows.append((extract, len(rows), name, str(pick.randint(-span, span) / 100)))
    rows += rows[:20] + [(0, 9999, "J1", "NaN"), (0, 9998, "J2", "abc")]
    assert len(set(check(spark.createDataFrame(rows, "extract_id long, row_num long, je_number string, functional_amount string")).values())) > 1


def test_delivered_journal(spark, sf_tiny, odd_dir):
    check(journal_lines(spark, odd_dir))
    assert cancelling_journals(journal_lines(spark, odd_dir).limit(0)).count() == 0
