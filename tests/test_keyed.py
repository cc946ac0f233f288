"""Catalog request batches and full replays, against a one-by-one replay."""

from __future__ import annotations

import pytest

from ledgerprep.operators import keyed
from ledgerprep.sources.tables import read_table

CATALOG = [("a", "A"), ("b", None)]
# Made-up requests covering the status table: repeats, missing fields, NULL names.
REQUESTS = [
    (1, "get", "a", None),
    (2, "create", "a", "x"),
    (3, "create", "n", "N1"),
    (4, "create", "n", "N2"),
    (5, "create", "m", None),
    (6, "create", None, "z"),
    (7, "update", "a", "A2"),
    (8, "update", "a", None),
    (9, "update", "zz", "q"),
    (10, "delete", "a", None),
    (11, "delete", "a", None),
    (12, "get", "a", None),
    (13, "create", "a", "A3"),
    (14, "get", None, None),
    (15, "delete", "b", None),
    (16, "update", "n", "N3"),
]


def replay_in_python(catalog, requests):
    state = dict(catalog)
    out = {}
    for seq, action, name, desc in sorted(requests, key=lambda r: r[0]):
        present = name is not None and name in state
        if action == "get":
            status = "found" if present else "not_found"
        elif action == "create":
            status = "invalid" if name is None or desc is None else ("conflict" if present else "created")
            if status == "created":
                state[name] = desc
        elif action == "update":
            status = "not_found" if not present else ("invalid" if desc is None else "updated")
            if status == "updated":
                state[name] = desc
        else:
            status = "deleted" if present else "not_found"
            if present:
                del state[name]
        out[seq] = (status, state.get(name) if name is not None else None)
    return out, state


def _frames(spark):
    cat = spark.createDataFrame(CATALOG, "name string, description string")
    req = spark.createDataFrame(REQUESTS, "seq bigint, action string, name string, description string")
    return cat, req


@pytest.mark.parametrize("block", [None, 1, 3])
def test_replay_matches_one_by_one(spark, block):
    cat, req = _frames(spark)
    expected, final = replay_in_python(CATALOG, REQUESTS)
    replayed = keyed.replay_with_state(cat, req, block)
    got = {r.seq: (r.status, r.description_after) for r in replayed.collect()}
    assert got == expected
    after = {r.name: r.description for r in keyed.catalog_after_replay(cat, replayed).collect()}
    assert after == final


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_replay_on_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    cat = read_table(spark, path, "account_catalog").select("name", "description")
    req = read_table(spark, path, "catalog_requests").select("seq", "action", "name", "description")
    expected, final = replay_in_python([tuple(r) for r in cat.collect()], [tuple(r) for r in req.collect()])
    for block in (None, 1, 40):
        replayed = keyed.replay_with_state(cat, req, block)
        got = {r.seq: (r.status, r.description_after) for r in replayed.collect()}
        assert got == expected
    assert {r.name: r.description for r in keyed.catalog_after_replay(cat, replayed).collect()} == final


def _batch(spark, action):
    cat, req = _frames(spark)
    only = [r for r in REQUESTS if r[1] == action]
    expected, final = replay_in_python(CATALOG, only)
    return cat, req, expected, final


def test_insert(spark):
    cat, req, expected, final = _batch(spark, "create")
    result = keyed.keyed_insert(cat, req)
    assert {r.seq: r.status for r in result.statuses.collect()} == {s: v[0] for s, v in expected.items()}
    assert {r.name: r.description for r in result.catalog.collect()} == final


def test_update(spark):
    cat, req, expected, final = _batch(spark, "update")
    result = keyed.keyed_update(cat, req)
    assert {r.seq: r.status for r in result.statuses.collect()} == {s: v[0] for s, v in expected.items()}
    assert {r.name: r.description for r in result.catalog.collect()} == final


def test_delete(spark):
    cat, req, expected, final = _batch(spark, "delete")
    result = keyed.keyed_delete(cat, req)
    assert {r.seq: r.status for r in result.statuses.collect()} == {s: v[0] for s, v in expected.items()}
    assert {r.name: r.description for r in result.catalog.collect()} == final


def test_lookup(spark):
    cat, req = _frames(spark)
    got = sorted((r.seq, r.status, r.description) for r in keyed.keyed_lookup(cat, req).collect())
    assert got == [(1, "found", "A"), (12, "found", "A"), (14, "not_found", None)]
    no_gets = req.where("action <> 'get'")
    listing = sorted((r.seq, r.name, r.status) for r in keyed.keyed_lookup(cat, no_gets).collect())
    assert listing == [(None, "a", "found"), (None, "b", "found")]


def versions_in_python(catalog, requests):
    """Every version by replaying the requests one by one."""
    versions = {name: [[None, None, desc]] for name, desc in catalog}
    statuses, _ = replay_in_python(catalog, requests)
    for seq, _, name, desc in sorted(requests, key=lambda r: r[0]):
        status = statuses[seq][0]
        if status in ("updated", "deleted"):
            versions[name][-1][1] = seq
        if status in ("created", "updated"):
            versions.setdefault(name, []).append([seq, None, desc])
    return {(name, i + 1, *v) for name, spans in versions.items() for i, v in enumerate(spans)}


@pytest.mark.parametrize("blocks", [None, 5])
def test_history_on_made_up_requests(spark, blocks):
    cat, req = _frames(spark)
    history = keyed.catalog_history(cat, keyed.replay_with_state(cat, req), blocks)
    assert {tuple(r) for r in history.collect()} == versions_in_python(CATALOG, REQUESTS)


def test_history_on_tables(spark, odd_dir):
    cat = read_table(spark, odd_dir, "account_catalog").select("name", "description")
    req = read_table(spark, odd_dir, "catalog_requests").select("seq", "action", "name", "description")
    rows = keyed.catalog_history(cat, keyed.replay_with_state(cat, req)).collect()
    expected = versions_in_python([tuple(r) for r in cat.collect()], [tuple(r) for r in req.collect()])
    assert {tuple(r) for r in rows} == expected
    assert len(rows) == len(expected)
