"""Physical plans: what the queries must never do at scale, and filters that must reach scans."""

from __future__ import annotations

import inspect

import pytest

from ledgerprep.plans import catalog, estimates, journal, labels, landed

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
MODULES = (journal, labels, catalog, landed, estimates)
# Queries that act eagerly while planning (fitting a model, checkpointing a replay).
EAGER = {"currency_imputation_model", "currency_imputation_accuracy", "catalog_state_after_replay", "catalog_requests_replayed"}


def _queries():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in EAGER:
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, query", list(_queries()), ids=[n for n, _ in _queries()])
def test_no_quadratic_joins_or_row_python(spark, sf_tiny, name, query):
    plan = _plan(query(spark, sf_tiny))
    assert not [node for node in FORBIDDEN if node in plan], name


def test_filters_reach_the_scan(spark, sf_tiny):
    assert "IsNull(business_unit)" in _plan(journal.missing_critical_rows(spark, sf_tiny))
    assert "IsNotNull(functional_currency_code)" in _plan(journal.distinct_currencies(spark, sf_tiny))
    assert "EqualTo(action,get)" in _plan(catalog.keyed_lookup(spark, sf_tiny))


def test_reports_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(journal.unit_currency_conflicts(spark, sf_tiny))
    assert "ReadSchema: struct<business_unit:string,functional_currency_code:string>" in plan
