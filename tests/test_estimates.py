"""Approximate profiles stay within their tolerances of the exact answers."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerprep.operators import approx, matching
from ledgerprep.operators.audit import account_name_variants
from ledgerprep.sources.tables import journal_lines, read_table

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity")


def test_distinct_estimates_within_five_percent(spark, sf_small):
    lines = journal_lines(spark, sf_small)
    exact = {
        r.business_unit: (r.j, r.c)
        for r in lines.groupBy("business_unit")
        .agg(F.countDistinct("je_number").alias("j"), F.countDistinct("functional_currency_code").alias("c"))
        .collect()
    }
    journals = {r.business_unit: r.est_journals for r in approx.approx_journals_by_unit(lines).collect()}
    codes = {r.business_unit: r.est_codes for r in approx.approx_distinct_currencies_by_unit(lines).collect()}
    assert set(journals) == set(codes) == set(exact)
    for unit, (j, c) in exact.items():
        assert abs(journals[unit] - j) <= 0.05 * j, unit
        assert abs(codes[unit] - c) <= 0.05 * c, unit


def test_quantiles_within_one_percent_of_rank(spark, odd_dir):
    lines = journal_lines(spark, odd_dir)
    values = defaultdict(list)
    for r in lines.select("gl_account_number", "functional_amount").collect():
        t = r.functional_amount.strip(" ") if r.functional_amount is not None else None
        x = float(t) if t is not None and NUMBER.fullmatch(t) else 0.0
        if math.isfinite(x):
            values[r.gl_account_number].append(x)
    got = {r.gl_account_number: r for r in approx.approx_amount_quantiles_by_account(lines).collect()}
    assert set(got) == set(values)
    for key, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[key].n_values == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(xs) if v == est]
            assert ranks and min(abs(r - rank) for r in ranks) <= max(1, 0.01 * n), (key, q)


def test_frequent_labels(spark, sf_small):
    cols = read_table(spark, sf_small, "extract_columns")
    counts = Counter(r.header for r in cols.collect())
    total = sum(counts.values())
    got = {r.header: r.est_count for r in approx.approx_frequent_header_labels(cols).collect()}
    for label, n in counts.items():
        if n >= 0.01 * total:
            assert label in got and abs(got[label] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert label not in got


def _clean(label):
    return re.sub(r"\s+", " ", re.sub(r"[^\w\s]", "", label.lower().strip()))


def test_account_name_variants_match_python(spark, odd_dir):
    lines = journal_lines(spark, odd_dir)
    names = defaultdict(set)
    for r in lines.select("gl_account_number", "gl_account_name").collect():
        if r.gl_account_number is None:
            continue
        names.setdefault(r.gl_account_number, set())
        if r.gl_account_name is not None:
            names[r.gl_account_number].add(_clean(r.gl_account_name))
    got = {r.gl_account_number: (r.n_names, r.names) for r in account_name_variants(lines).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in names.items()}


def test_label_inventory_counts(spark, sf_small):
    cols = read_table(spark, sf_small, "extract_columns")
    rows = cols.collect()
    extracts = defaultdict(set)
    for r in rows:
        extracts[r.header].add(r.extract_id)
    counts = Counter(r.header for r in rows)
    got = {r.header: (r.n_extracts, r.n_columns) for r in matching.header_label_inventory(cols).collect()}
    assert got == {h: (len(extracts[h]), counts[h]) for h in counts}
