"""Similar names against scoring all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ledgerprep.functions.similarity import ratio
from ledgerprep.functions.text import clean_label, strip_whitespace
from ledgerprep.operators.similar_names import similar_account_names, similar_pairs
from ledgerprep.sources.tables import journal_lines


def all_pairs(names, threshold):
    return {(a, b): ratio(a, b) for a, b in combinations(sorted(names), 2) if ratio(a, b) >= threshold}


@pytest.mark.parametrize("threshold", [0.6, 0.8, 0.9, 1.0])
def test_equals_scoring_all_pairs(spark, threshold):
    pick = random.Random(1)
    names = {"a", "b", "ab", "travel", "trvel", "tide", "diet", "éé中", "é中"}
    for _ in range(25):
        name = "".join(pick.choice("abcdé ") for _ in range(pick.randint(1, 30)))
        names.add(name)
        for _ in range(8):  # a few characters dropped, added or replaced
            letters = list(name)
            for _ in range(pick.randint(1, 4)):
                at = pick.randrange(len(letters) + 1)
                letters[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "z"])
            names.add("".join(letters) or "x")
    table = spark.createDataFrame([(n,) for n in names], "name string")
    rows = similar_pairs(table, threshold).collect()
    expected = all_pairs(names, threshold)
    assert {(r.name_a, r.name_b): r.score for r in rows} == expected
    assert len(rows) == len(expected)
    assert len(expected) > 50 or threshold == 1.0


def test_account_names_of_the_journal(spark, sf_tiny):
    lines = journal_lines(spark, sf_tiny)
    cleaned = lines.select(strip_whitespace(clean_label(lines.gl_account_name)).alias("name"))
    counts = {r.name: r["count"] for r in cleaned.groupBy("name").count().collect() if r.name}
    got = {(r.name_a, r.name_b): (r.score, r.n_lines_a, r.n_lines_b) for r in similar_account_names(lines).collect()}
    assert got == {(a, b): (s, counts[a], counts[b]) for (a, b), s in all_pairs(counts, 0.9).items()}
    assert similar_account_names(lines.limit(0)).count() == 0
