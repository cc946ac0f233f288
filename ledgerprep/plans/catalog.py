"""Account-catalog queries: request batches and full replays against ``account_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import keyed
from ledgerprep.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    catalog = read_table(spark, data_dir, "account_catalog").select("name", "description")
    requests = read_table(spark, data_dir, "catalog_requests").select("seq", "action", "name", "description")
    return catalog, requests


def keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog record of every ``get`` request: seq, name, status, description."""
    return keyed.keyed_lookup(*_inputs(spark, data_dir))


def keyed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of the ``create`` requests applied in seq order (nothing written)."""
    return keyed.keyed_insert(*_inputs(spark, data_dir)).statuses


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of the ``update`` requests; updates never insert (nothing written)."""
    return keyed.keyed_update(*_inputs(spark, data_dir)).statuses


def keyed_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of the ``delete`` requests: first request per existing key deletes it."""
    return keyed.keyed_delete(*_inputs(spark, data_dir)).statuses


def catalog_state_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account catalog after every request is applied in seq order: name, description."""
    catalog, requests = _inputs(spark, data_dir)
    return keyed.catalog_after_replay(catalog, keyed.replay_with_state(catalog, requests))


def catalog_requests_replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of every request applied in seq order (no tables written)."""
    return keyed.replay_requests(*_inputs(spark, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each catalog record with the span of requests in which it was valid."""
    catalog, requests = _inputs(spark, data_dir)
    return keyed.catalog_history(catalog, keyed.replay_with_state(catalog, requests))
