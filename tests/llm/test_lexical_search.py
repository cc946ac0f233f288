"""Ranked search against scoring every pair of item and document."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from ledgerprep.llm import lexical_search
from ledgerprep.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_pair(docs: list[tuple], items: list[tuple], depth: int) -> set[tuple]:
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    ranks = set()
    for item, text in items:
        scores = []
        for doc, counts in counted:
            norm = 75 + 25 * counts.total() * n // total
            score = 0
            for term in terms(text):
                holders = sum(1 for _, c in counted if term in c)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * norm))
            if score and doc is not None:
                scores.append((-score, doc))
        ranks |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:depth])}
    return ranks


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(3)
    words = [f"{pick.choice('aéñ中z')}{i % 37}" for i in range(120)]
    text = lambda n: "".join(pick.choice(words).upper() + pick.choice(" ,.-\n") for _ in range(n))
    docs = [(i * 7 % 1009, text(pick.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(2000 + i, docs[0][1]) for i in range(30)]  # ties beyond the depth
    docs += [(3000, None), (3001, ""), (3002, " .,\n"), (3003, text(20_000)), (None, text(50))]
    items = [(i, text(pick.choice([1, 4, 40]))) for i in range(25)] + [(90, docs[0][1]), (91, None), (92, "!"), (93, "unseen")]
    return docs, items


@pytest.mark.parametrize("index_terms, at_once", [(1_000_000, 2_000_000), (100, 50)])
def test_ranks_equal_scoring_every_pair(spark, monkeypatch, made_up, index_terms, at_once):
    monkeypatch.setattr(lexical_search, "INDEX_TERMS", index_terms)
    monkeypatch.setattr(lexical_search, "_SCORES_AT_ONCE", at_once)
    docs, items = made_up
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, terms int")
    got = rank_documents(table, queries, 8).collect()
    assert len(got) == len({(r.item_id, r.rank) for r in got})
    assert {tuple(r) for r in got} == every_pair(docs, items, 8)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "red apple"), (1, "red apple"), (2, "green pear")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "red"), ("a", "red"), ("a", "pear"), (None, "red")], "item_id string, text string")
    assert [tuple(r)[:3] for r in rank_documents(docs, items).orderBy("rank").collect()] == [("a", 1, 2), ("a", 2, 1), ("a", 3, 1)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
