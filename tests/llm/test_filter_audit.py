"""Filter steps against applying the filters one by one in every order."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from ledgerprep.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(docs: list[tuple]) -> list[set[str]]:
    first: dict[str, int] = {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    result = []
    for doc, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc,
        }
        result.append({f for f, failed in tests.items() if failed})
    return result


def applied_in_order(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    failed = failures(docs)
    rows = []
    for part in {source or "" for _, _, source in docs}:
        here = [(doc, f) for (doc, _, source), f in zip(docs, failed, strict=True) if (source or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = here
            for step, name in enumerate(order):
                gone = [(doc, f) for doc, f in left if name in f]
                left = [(doc, f) for doc, f in left if name not in f]
                total = sum(name in f for _, f in here)
                good, toxic = (sum(labels.get(doc, (0, 0))[i] == 1 for doc, _ in gone) for i in (0, 1))
                alone = sum(f == {name} for _, f in here)
                rows.append([part, "".join(order), step + 1, len(left), len(gone), total - len(gone), alone, good, toxic])
    over_all = {}
    for r in rows:
        place = (r[0], r[1][r[2] - 1])
        over_all[place] = over_all.get(place, 0) + r[4]
    return {(*r, over_all[r[0], r[1][r[2] - 1]]) for r in rows}


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(6)
    docs = []
    for i in range(250):
        if docs and pick.random() < 0.3:
            text = pick.choice(docs)[1]
        else:
            words = [f"é{pick.randrange(pick.choice([20, 2000]))}" for _ in range(pick.choice([10, 49, 50, 80]))]
            words += ["ABCDEFGH"] * pick.choice([0, 0, 3]) + ["a#"] * pick.choice([0, 0, 1])
            text = " ".join(words)
        docs.append((i * 13 % 997, text, pick.choice(["web", "web", "books", None, ""])))
    return docs + [(2000, None, "odd"), (2001, "", "odd"), (2002, "\n ", "odd"), (2003, "Long text " * 50_000, "odd")]


def test_steps_equal_filtering_in_every_order(spark, made_up):
    labels = {doc: (doc % 2, doc % 3 // 2) for doc, _, _ in made_up[:200]} | {7777: (1, 1), 2000: (None, 1)}
    docs = spark.createDataFrame([(*d, "x", True) for d in made_up], "doc_id long, text string, source string, failed string, good boolean")
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs.repartition(4), table)
    rows = got.collect()
    assert len(rows) == 600 * 4
    assert {tuple(r) for r in rows} == applied_in_order(made_up, labels)


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "same", "a"), (4, "same", "a"), (4, "same", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    steps = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (steps.kept, steps.removed, steps.good_lost, steps.toxic_lost) == (1, 2, 1, 1)
    assert filter_audit.audit_filters(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


@pytest.mark.parametrize("n", range(1, 7))
def test_swaps_reach_every_order(n):
    order = list(range(n))
    seen = {tuple(order)}
    for level in filter_audit.adjacent_swaps(n):
        order[level], order[level + 1] = order[level + 1], order[level]
        assert tuple(order) not in seen
        seen.add(tuple(order))
    assert len(seen) == len(set(itertools.permutations(range(n))))
