"""SimHash groups against all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from ledgerprep.llm import simhash
from ledgerprep.llm.components import connected_components


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def smallest_reachable(nodes: dict[int, int], linked) -> dict[int, int]:
    group = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and linked(nodes[a], nodes[b]):
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("paired_cell", [100, 1])
def test_groups_equal_all_pairs(spark, monkeypatch, paired_cell):
    monkeypatch.setattr(simhash, "PAIRED_CELL", paired_cell)
    pick = random.Random(1)
    words = [f"w{i}" for i in range(40)]
    base = [" ".join(pick.choice(words) for _ in range(150)) for _ in range(5)]
    texts = [None, "", " \n", "One", "one", "A b", *base]
    for text in base:
        for _ in range(10):  # near copies with one or two words changed
            changed = text.split()
            for _ in range(pick.randint(0, 2)):
                changed[pick.randrange(150)] = pick.choice(words)
            texts.append("  ".join(changed).upper())
    docs = spark.createDataFrame([(i * 7 % 1000, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {i * 7 % 1000: fingerprint(t) for i, t in enumerate(texts)}
    expected = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert 5 < len(set(expected.values())) < len(texts)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("paired_cell", [100, 1])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_join_all_close_values(spark, monkeypatch, paired_cell, max_bits):
    monkeypatch.setattr(simhash, "PAIRED_CELL", paired_cell)
    pick = random.Random(2)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        center = pick.getrandbits(64)
        values |= {center ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for _ in range(8)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.close_fingerprints(spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long"), max_bits)
    got = {r.node: r.component for r in connected_components(links).collect()}
    nodes = {s: v for v, s in signed.items()}
    expected = smallest_reachable(nodes, lambda a, b: (a ^ b).bit_count() <= max_bits)
    assert {s: got.get(s, s) for s in nodes} == expected


def test_long_chain_and_empty_links(spark):
    chain = spark.range(200).selectExpr("id a", "id + 1 b").unionByName(spark.sql("select 500L a, 400L b"))
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}
    assert connected_components(chain.limit(0)).count() == 0


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (4, "a b c")], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 3
