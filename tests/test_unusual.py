"""Exact medians by counting against sorting."""

from __future__ import annotations

import random
import statistics

from ledgerprep.operators.unusual import middle_values


def test_middle_values_equal_sorting(spark):
    pick = random.Random(2)
    groups = {None: [0], "one": [2**63 - 1], "two": [5, 2**62], "same": [7] * 9, "far": [1, 2**20, 2**40, 2**60]}
    groups |= {f"g{i}": [pick.getrandbits(pick.choice([4, 17, 33, 62])) for _ in range(pick.randint(1, 200))] for i in range(20)}
    rows = [(g, v, 1) for g, values in groups.items() for v in values] + [("same", 7, 10**9)]
    table = spark.createDataFrame(rows, "name string, value long, n long").selectExpr("struct(name) group", "value", "n")
    got = {r.group.name: (r.low, r.high) for r in middle_values(table).collect()}
    assert got == {g: (statistics.median_low(v), statistics.median_high(v)) for g, v in groups.items()}
