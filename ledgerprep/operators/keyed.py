"""Keyed-table maintenance: applying batches of requests to a catalog.

A catalog is a table keyed by ``name`` with a ``description``. Requests ``(seq, action,
name, description)`` ask to get, create, update or delete one record; keys compare exactly
and a NULL name matches nothing. Every operator returns one status per request, equal to
applying the requests one by one in ``seq`` order, plus the catalog that results.

Plain Parquet has no ``MERGE``, so changes are joins: anti-joins drop deleted keys, unions
add created ones, and per-key aggregates pick the winning request. All per-key choices use
partial aggregates (``min``, ``max_by``), which stay cheap when one key gets most requests.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.operators.scan import range_blocks, running_count, running_last

FOUND, NOT_FOUND = "found", "not_found"
CREATED, CONFLICT, INVALID = "created", "conflict", "invalid"
UPDATED, DELETED = "updated", "deleted"


class BatchResult(NamedTuple):
    """Statuses per request and the catalog after the batch."""

    statuses: DataFrame
    catalog: DataFrame


def _keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("name", F.lit(True).alias("_exists"))


def keyed_lookup(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Fetch records for ``get`` requests: ``seq, name, status, description``.

    With no get requests at all the whole catalog is listed as ``found`` with NULL seq; the
    check is a scalar subquery, so both branches live in one plan.
    """
    gets = requests.where(F.col("action") == "get").select("seq", "name")
    records = catalog.select("name", F.col("description").alias("_desc"), F.lit(True).alias("_exists"))
    looked_up = gets.join(records, "name", "left").select(
        "seq",
        "name",
        F.when(F.col("_exists"), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        F.col("_desc").alias("description"),
    )
    no_gets = gets.select((F.count(F.lit(1)) == 0).alias("none")).scalar()
    listing = catalog.where(no_gets).select(
        F.lit(None).cast("bigint").alias("seq"), "name", F.lit(FOUND).alias("status"), "description"
    )
    return looked_up.unionByName(listing)


def keyed_insert(catalog: DataFrame, requests: DataFrame) -> BatchResult:
    """Apply ``create`` requests in seq order.

    ``invalid`` when name or description is NULL; else ``conflict`` when the key exists in
    the catalog or was created by an earlier request of the batch; else ``created``. The
    first valid request per new key wins; invalid requests never claim a key.
    """
    creates = requests.where(F.col("action") == "create").select("seq", "name", "description")
    valid = F.col("name").isNotNull() & F.col("description").isNotNull()
    first = creates.where(valid).groupBy("name").agg(F.min("seq").alias("_first_seq"))
    judged = creates.join(first, "name", "left").join(_keys(catalog), "name", "left")
    status = (
        F.when(~valid, F.lit(INVALID))
        .when(F.col("_exists").isNotNull(), F.lit(CONFLICT))
        .when(F.col("seq") == F.col("_first_seq"), F.lit(CREATED))
        .otherwise(F.lit(CONFLICT))
    )
    statuses = judged.select("seq", "name", "description", status.alias("status"))
    created = statuses.where(F.col("status") == CREATED).select("name", "description")
    return BatchResult(statuses.select("seq", "status"), catalog.select("name", "description").unionByName(created))


def keyed_update(catalog: DataFrame, requests: DataFrame) -> BatchResult:
    """Apply ``update`` requests; never inserts.

    ``not_found`` when the name is NULL or absent; else ``invalid`` when the description is
    NULL; else ``updated``. Each updated key takes the description of its last (largest
    seq) updated request.
    """
    updates = requests.where(F.col("action") == "update").select("seq", "name", "description")
    judged = updates.join(_keys(catalog), "name", "left")
    status = (
        F.when(F.col("_exists").isNull(), F.lit(NOT_FOUND))
        .when(F.col("description").isNull(), F.lit(INVALID))
        .otherwise(F.lit(UPDATED))
    )
    statuses = judged.select("seq", "name", "description", status.alias("status"))
    latest = (
        statuses.where(F.col("status") == UPDATED)
        .groupBy("name")
        .agg(F.max_by("description", "seq").alias("_new_desc"))
    )
    new_catalog = catalog.join(latest, "name", "left").select(
        "name", F.coalesce(F.col("_new_desc"), F.col("description")).alias("description")
    )
    # A record whose description was NULL and is not updated keeps NULL; an update never
    # writes NULL because NULL descriptions are invalid.
    return BatchResult(statuses.select("seq", "status"), new_catalog)


def keyed_delete(catalog: DataFrame, requests: DataFrame) -> BatchResult:
    """Apply ``delete`` requests: the first request per existing key is ``deleted``; later
    repeats, NULL and absent names are ``not_found``."""
    deletes = requests.where(F.col("action") == "delete").select("seq", "name")
    first = (
        deletes.where(F.col("name").isNotNull())
        .join(_keys(catalog), "name", "left_semi")
        .groupBy("name")
        .agg(F.min("seq").alias("_first_seq"))
    )
    judged = deletes.join(first, "name", "left")
    status = F.when(F.col("seq") == F.col("_first_seq"), F.lit(DELETED)).otherwise(F.lit(NOT_FOUND))
    statuses = judged.select("seq", status.alias("status"))
    return BatchResult(statuses, catalog.join(first, "name", "left_anti").select("name", "description"))


def replay_with_state(catalog: DataFrame, requests: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Apply mixed requests in ascending seq, each seeing all earlier ones.

    Returns ``seq, action, name, status, description_after, present_after``: the key's
    description right after the request (NULL when the key is then absent) and whether the
    key exists then.

    Existence before a request is decided by the last earlier request that settles it: a
    delete (absent afterwards) or a valid create (present afterwards, created or not); with
    none, the catalog decides. The description after a request is that of the last
    ``created`` or ``updated`` request so far, else the catalog's. Both are running "last
    value" scans per key, computed with :func:`running_last` so that a key hit by most
    requests is still spread over many tasks.
    """
    reqs = requests.select("seq", "action", "name", "description")
    named = reqs.where(F.col("name").isNotNull())
    unnamed = reqs.where(F.col("name").isNull()).select(
        "seq",
        "action",
        "name",
        F.when(F.col("action") == "create", F.lit(INVALID)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        F.lit(None).cast("string").alias("description_after"),
        F.lit(False).alias("present_after"),
    )

    initial = catalog.select("name", F.lit(True).alias("_init_exists"), F.col("description").alias("_init_desc"))
    base = range_blocks(named.join(initial, "name", "left"), "seq", n_blocks)

    action = F.col("action")
    desc_missing = F.col("description").isNull()
    is_valid_create = (action == "create") & ~desc_missing
    base = base.withColumn("_settles", F.when(action == "delete", F.lit(False)).when(is_valid_create, F.lit(True)))
    # Each running scan reads its input twice (in-block window and block summary); reading
    # a checkpoint instead of re-running the scans and joins above keeps that cheap.
    base = materialise(base)
    with_prior = running_last(base, ["name"], "seq", "_settles", "_prior", "_block")
    exists_before = F.coalesce(F.col("_prior"), F.col("_init_exists"), F.lit(False))

    status = (
        F.when(action == "get", F.when(exists_before, F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)))
        .when(
            action == "create",
            F.when(desc_missing, F.lit(INVALID)).when(exists_before, F.lit(CONFLICT)).otherwise(F.lit(CREATED)),
        )
        .when(
            action == "update",
            F.when(~exists_before, F.lit(NOT_FOUND)).when(desc_missing, F.lit(INVALID)).otherwise(F.lit(UPDATED)),
        )
        .when(action == "delete", F.when(exists_before, F.lit(DELETED)).otherwise(F.lit(NOT_FOUND)))
        .otherwise(F.lit(INVALID))
    )
    present_after = F.when(action == "delete", F.lit(False)).when(is_valid_create, F.lit(True)).otherwise(exists_before)
    judged = (
        with_prior.withColumn("status", status)
        .withColumn("present_after", present_after)
        .withColumn("_set_desc", F.when(F.col("status").isin(CREATED, UPDATED), F.col("description")))
    )
    judged = materialise(judged)
    with_desc = running_last(judged, ["name"], "seq", "_set_desc", "_last_desc", "_block", inclusive=True)
    description_after = F.when(F.col("present_after"), F.coalesce(F.col("_last_desc"), F.col("_init_desc")))
    replayed = with_desc.select(
        "seq", "action", "name", "status", description_after.alias("description_after"), "present_after"
    )
    return replayed.unionByName(unnamed)


def replay_requests(catalog: DataFrame, requests: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Statuses of a replay: ``seq, action, name, status, description_after``."""
    return replay_with_state(catalog, requests, n_blocks).drop("present_after")


def catalog_after_replay(catalog: DataFrame, replayed: DataFrame) -> DataFrame:
    """The catalog after a replay (from :func:`replay_with_state`): each requested key in the
    state its last request left, every other record unchanged. ``name, description``."""
    last = (
        replayed.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.max_by(
                F.struct(F.col("present_after").alias("present"), F.col("description_after").alias("desc")), "seq"
            ).alias("_last")
        )
    )
    merged = catalog.select("name", "description").join(last, "name", "full_outer")
    return merged.where(F.coalesce(F.col("_last.present"), F.lit(True))).select(
        "name",
        F.when(F.col("_last").isNull(), F.col("description")).otherwise(F.col("_last.desc")).alias("description"),
    )


def catalog_history(catalog: DataFrame, replayed: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Every version of each record with the span of requests in which it was valid:
    ``name, version, valid_from, valid_to, description``.

    ``replayed`` is the result of :func:`replay_with_state`. A version starts with the catalog's
    own record (``valid_from`` NULL) or a created or updated request, and ends with the key's
    next updated or deleted one (``valid_to`` NULL if it still stands). Versions are numbered
    by a running count, so a key that most requests change is spread over many tasks.
    """
    changes = replayed.where(F.col("name").isNotNull() & F.col("status").isin(CREATED, UPDATED, DELETED))
    changes = changes.select("name", "seq", "status", F.col("description_after").alias("description"))
    initial = catalog.select("name", F.lit(None).cast("long").alias("seq"), F.lit(CREATED).alias("status"), "description")
    ordered = range_blocks(changes, "seq", n_blocks).unionByName(initial.withColumn("_block", F.lit(-1).cast("long")))
    ordered = materialise(ordered.withColumn("_starts", F.col("status") != DELETED))
    counted = running_count(ordered, ["name"], "seq", "_starts", "version", "_block", inclusive=True)

    # An update both ends a version and starts the next one.
    start = F.struct("version", F.col("seq").alias("valid_from"), F.lit(None).cast("long").alias("valid_to"), "description")
    ended = F.when(F.col("_starts"), F.col("version") - 1).otherwise(F.col("version"))
    end = F.struct(
        ended.alias("version"), F.lit(None).cast("long").alias("valid_from"), F.col("seq").alias("valid_to"), F.lit(None).cast("string").alias("description")
    )
    sides = F.array(F.when(F.col("_starts"), start), F.when(F.col("status") != CREATED, end))
    versions = counted.select("name", F.inline(F.array_compact(sides)))
    return versions.groupBy("name", "version").agg(*[F.max(c).alias(c) for c in ("valid_from", "valid_to", "description")])
