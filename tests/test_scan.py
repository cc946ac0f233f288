"""Blocked running scans: equal-count blocks under skew, results equal a plain loop."""

from __future__ import annotations

import random

from ledgerprep.operators.scan import fixed_blocks, range_blocks, running_count, running_last


def test_range_blocks_stay_balanced_under_a_dense_burst(spark):
    # One key's requests packed into a narrow range, the rest spread far apart.
    rows = [("hot", i) for i in range(900)] + [(f"k{i}", 10**6 + i * 10**9) for i in range(100)]
    df = spark.createDataFrame(rows, "name string, seq bigint")
    blocks = range_blocks(df, "seq", 10).groupBy("_block").count().collect()
    sizes = [r["count"] for r in blocks]
    assert sum(sizes) == 1000 and max(sizes) <= 250


def test_running_scans_equal_a_loop(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}"
        value = rng.choice([None, None, "a", "b", "c"])
        rows.append((key, i * 3 + rng.randrange(3), value, rng.random() < 0.3))
    df = spark.createDataFrame(rows, "k string, o bigint, v string, f boolean")
    blocked = range_blocks(df, "o", 7).checkpoint()
    last = running_last(blocked, ["k"], "o", "v", "last", "_block")
    counted = running_count(blocked, ["k"], "o", "f", "n", "_block", inclusive=True)

    expected_last, expected_n, state_v, state_n = {}, {}, {}, {}
    for k, o, v, f in sorted(rows, key=lambda r: r[1]):
        expected_last[o] = state_v.get(k)
        if v is not None:
            state_v[k] = v
        state_n[k] = state_n.get(k, 0) + (1 if f else 0)
        expected_n[o] = state_n[k]
    assert {r.o: r["last"] for r in last.collect()} == expected_last
    assert {r.o: r.n for r in counted.collect()} == expected_n


def test_fixed_blocks(spark):
    df = spark.createDataFrame([(0,), (999,), (1000,), (2500,)], "line_no int")
    assert [r.b for r in df.select(fixed_blocks("line_no", 1000).alias("b")).collect()] == [0, 0, 1, 2]
