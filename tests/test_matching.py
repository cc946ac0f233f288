"""Header-label cleaning, similarity and matching."""

from __future__ import annotations

import difflib

import pytest
from pyspark.sql import functions as F

from ledgerprep.functions.similarity import ratio
from ledgerprep.functions.text import clean_label
from ledgerprep.operators import matching
from ledgerprep.schema import CANONICAL_NAMES, vocabulary
from ledgerprep.sources.tables import read_table

LABELS = [
    ("Fiscal Year", "Fiscal Year", 1.0),
    ("BUSINESS   UNIT", "Business Unit", 1.0),
    ("Period #", "Period", 1.0),
    ("date", "Effective Date", 1.0),
    ("entry_date", "Entry Date", 1.0),
    ("Amout", "Functional Amount", 0.9091),
    ("G/L Account", "GL Account Number", 0.9),
    ("je no", "Journal Entry Number", 0.8),
    ("udf4", "User Defined Field 1", 0.75),
    ("rate", "Effective Date", 0.75),
    ("debit", None, None),
    ("###", None, None),
]


def _columns(spark, headers, extract_id=1):
    return spark.createDataFrame([(extract_id, i + 1, h) for i, h in enumerate(headers)], "extract_id bigint, position int, header string")


def test_clean_label(spark):
    df = spark.createDataFrame([("Period #",), ("G/L Account",), ("Système Date",), ("###",), ("  A  b\t",)], "h string")
    got = [r.c for r in df.select(clean_label(F.col("h")).alias("c")).collect()]
    assert got == ["period ", "gl account", "système date", "", "a b"]


def test_fuzzy_match_fixture(spark):
    got = {r.header: (r.match, r.score) for r in matching.fuzzy_match_labels(_columns(spark, [l for l, _, _ in LABELS])).collect()}
    for label, match, score in LABELS:
        assert got[label][0] == match, label
        assert (got[label][1] is None) if score is None else got[label][1] == pytest.approx(score, abs=1e-4), label


def _python_match(label, threshold=0.7):
    """The matching rule in plain Python, over the same vocabulary."""
    import re

    cleaned = re.sub(r"\s+", " ", re.sub(r"[^\w\s]", "", label.lower().strip()))
    for name in CANONICAL_NAMES:
        if cleaned == name.lower():
            return name, 1.0
    best, best_score = None, 0.0
    for _, name, candidate in vocabulary():
        s = difflib.SequenceMatcher(None, cleaned.lower().strip(), candidate.lower().strip()).ratio()
        if s > best_score and s >= threshold:
            best, best_score = name, s
    return best, (best_score if best else None)


def test_matches_equal_python_rule_on_delivered_labels(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        cols = read_table(spark, folder, "extract_columns")
        for r in matching.fuzzy_match_labels(cols).collect():
            match, score = _python_match(r.header)
            assert r.match == match, r.header
            assert (r.score is None) if score is None else r.score == pytest.approx(score), r.header


def test_similarity_scores_equal_difflib(spark, sf_small):
    scores = matching.similarity_scores(read_table(spark, sf_small, "extract_columns")).collect()
    headers = {r.header for r in scores}
    assert len(scores) == len(headers) * len(CANONICAL_NAMES)
    for r in scores:
        expected = difflib.SequenceMatcher(None, r.header.lower().strip(), r.canonical_name.lower().strip()).ratio()
        assert r.score == pytest.approx(expected), (r.header, r.canonical_name)


def test_ratio_is_ordered():
    assert ratio("tide", "diet") == 0.25 and ratio("diet", "tide") == 0.5
    assert round(ratio("amout", "amount"), 3) == 0.909 and ratio("", "") == 1.0


def test_conform_resolves_conflicts(spark):
    out = matching.conform_headers(_columns(spark, ["amt", "Amout", "debit"])).orderBy("position").collect()
    assert [r.column_name for r in out] == ["Functional Amount", "Amout", "debit"]
    exact_wins = matching.conform_headers(_columns(spark, ["amount", "Functional Amount"])).orderBy("position").collect()
    assert [r.column_name for r in exact_wins] == ["amount", "Functional Amount"]


def test_conflicts_and_missing_fields(spark):
    cols = _columns(spark, ["amt", "Amout", "debit", "Fiscal Year"])
    conflicts = matching.header_conflicts_by_extract(cols).collect()
    assert [(r.canonical_name, r.n_columns, r.positions, r.winner_position) for r in conflicts] == [
        ("Functional Amount", 2, [1, 2], 1)
    ]
    missing = {r.canonical_name for r in matching.extract_missing_fields(cols).collect()}
    assert missing == set(CANONICAL_NAMES) - {"Functional Amount", "Fiscal Year"}


def test_layout_groups(spark):
    cols = _columns(spark, ["a", "b"], 1).union(_columns(spark, ["a", "b"], 2)).union(_columns(spark, ["b", "a"], 3))
    got = {tuple(r.headers): (r.n_extracts, r.extract_ids) for r in matching.extract_layout_groups(cols).collect()}
    assert got == {("a", "b"): (2, [1, 2]), ("b", "a"): (1, [3])}


def test_scoring_runs_once_per_distinct_label(spark, sf_small):
    cols = read_table(spark, sf_small, "extract_columns")
    plan = matching.header_label_inventory(cols)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "CartesianProduct" not in plan


def _python_conform(rows):
    """Conforming in plain Python: per extract, each matched name goes to the exact winner,
    then the best score, then the lowest position."""
    by_extract = {}
    for r in rows:
        by_extract.setdefault(r.extract_id, []).append(r)
    names, conflicts, missing = {}, {}, {}
    for extract, cols in by_extract.items():
        claims = {}
        for c in cols:
            match, score = _python_match(c.header)
            names[(extract, c.position)] = c.header
            if match is not None:
                exact = match.lower() == re_clean(c.header)
                claims.setdefault(match, []).append((not exact, -score, c.position))
        for match, claimants in claims.items():
            winner = sorted(claimants)[0][2]
            names[(extract, winner)] = match
            if len(claimants) >= 2:
                conflicts[(extract, match)] = (len(claimants), sorted(p for _, _, p in claimants), winner)
        given = {names[(extract, c.position)] for c in cols}
        missing[extract] = {n for n in CANONICAL_NAMES if n not in given}
    return names, conflicts, missing


def re_clean(label):
    import re

    return re.sub(r"\s+", " ", re.sub(r"[^\w\s]", "", label.lower().strip()))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_conforming_equals_python(spark, request, folder):
    cols = read_table(spark, request.getfixturevalue(folder), "extract_columns")
    names, conflicts, missing = _python_conform(cols.collect())
    got_names = {(r.extract_id, r.position): r.column_name for r in matching.conform_headers(cols).collect()}
    assert got_names == names
    got_conflicts = {
        (r.extract_id, r.canonical_name): (r.n_columns, r.positions, r.winner_position)
        for r in matching.header_conflicts_by_extract(cols).collect()
    }
    assert got_conflicts == conflicts
    got_missing = {}
    for r in matching.extract_missing_fields(cols).collect():
        got_missing.setdefault(r.extract_id, set()).add(r.canonical_name)
    assert got_missing == {k: v for k, v in missing.items() if v}
