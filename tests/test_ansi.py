"""Results do not depend on the session's ANSI setting."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerprep.plans import jobs, journal


@pytest.mark.parametrize(
    "query",
    [
        journal.coerce_amount,
        journal.cast_entry_date,
        journal.derive_period,
        journal.format_float_plain,
        journal.format_int_padded,
        journal.format_int_plain,
        journal.imbalanced_journals,
        journal.parse_mixed_dates,
        jobs.numeric_fields_job,
    ],
)
def test_same_rows_with_and_without_ansi(spark, odd_dir, query):
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(Counter(tuple(str(v) for v in r) for r in query(spark, odd_dir).collect()))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
