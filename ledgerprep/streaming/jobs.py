"""Structured Streaming jobs over arriving journal lines, requests and landed extracts.

Every job takes a streaming DataFrame (see :mod:`ledgerprep.streaming.sources`) and an
output folder holding its checkpoint and tables, and returns the started
:class:`~pyspark.sql.streaming.StreamingQuery`. A matching ``*_table`` function reads the
current result. Restarting a job with the same folder resumes from its checkpoint:

* stateless jobs append each micro-batch to a :class:`~ledgerprep.streaming.sinks.ChangeLog`,
  whose per-batch partitions are overwritten if a batch is re-run;
* stateful jobs keep running aggregates in the state store (update mode) and publish the
  changed rows of each micro-batch to such a log.

No job drops late lines: aggregates are keyed by arrival day or by journal, never closed by
a watermark, so a line that arrives months after its effective date still counts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerprep.functions.amounts import MONEY_TYPE, coerced_amount, money
from ledgerprep.operators import keyed, rows
from ledgerprep.operators.audit import missing_critical_lines
from ledgerprep.operators.missing import clean_lines
from ledgerprep.schema import JOURNAL_COLUMNS, REQUIRED_FIELDS
from ledgerprep.sources.csv_text import load_journal_records
from ledgerprep.streaming.sinks import BATCH, ChangeLog, current_rows, log_exists, read_log


def _paths(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, "checkpoint"), os.path.join(out_dir, "table")


def start_job(stream_writer, out_dir: str, available_now: bool) -> StreamingQuery:
    """Start a stream with its checkpoint in ``out_dir``, until caught up or for good."""
    checkpoint, _ = _paths(out_dir)
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Micro-batches between snapshots of a change log's current table.
SNAPSHOT_EVERY = 20


def _logged(agg: DataFrame, keys: list[str], out_dir: str, available_now: bool) -> StreamingQuery:
    _, table = _paths(out_dir)
    log = ChangeLog(table, keys=keys, snapshot_every=SNAPSHOT_EVERY)
    return start_job(agg.writeStream.outputMode("update").foreachBatch(log), out_dir, available_now)


def _appended(df: DataFrame, out_dir: str, available_now: bool) -> StreamingQuery:
    _, table = _paths(out_dir)
    return start_job(df.writeStream.outputMode("append").foreachBatch(ChangeLog(table)), out_dir, available_now)


def arrival_day(received_at: Column) -> Column:
    """UTC calendar day of an arrival time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(received_at) / F.lit(86400)).cast("int"))


def _line_money() -> Column:
    return money(coerced_amount(F.col("functional_amount")))


def _exact(total: Column, bad: Column) -> Column:
    return F.when(bad == 0, total.try_cast(MONEY_TYPE))


# --- running journal totals ------------------------------------------------------------


def start_journal_totals(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-journal exact totals as lines arrive (NULL journal number is one group)."""
    m = _line_money()
    agg = lines.groupBy("je_number").agg(F.sum(m).alias("sum_money"), F.count_if(m.isNull()).alias("bad_lines"))
    return _logged(agg, ["je_number"], out_dir, available_now)


def journal_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: ``je_number, total_amount``."""
    current = current_rows(spark, _paths(out_dir)[1], ["je_number"])
    return current.select("je_number", _exact(F.col("sum_money"), F.col("bad_lines")).alias("total_amount"))


# --- daily imbalance alerts ------------------------------------------------------------


def start_imbalance_alerts(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep per arrival day and journal the sum of the lines received that day, and emit
    each day's alerts once the day is complete.

    A day is complete once lines of a later day have arrived. After logging a micro-batch,
    the alerts of every complete day that none were emitted for are appended to ``alerts``
    under the batch's partition, so files may land in any order (a re-run overwrites its own
    partition, so no alert is emitted twice). The last day stays open until a later day
    arrives; :func:`imbalance_alerts_table` always covers every day.
    """
    m = _line_money()
    agg = lines.groupBy(arrival_day(F.col("received_at")).alias("day"), "je_number").agg(
        F.sum(m).alias("sum_money"), F.count_if(m.isNull()).alias("bad_lines")
    )
    _, table = _paths(out_dir)
    daily_log = ChangeLog(table, keys=["day", "je_number"], snapshot_every=SNAPSHOT_EVERY)
    alerts_log, days_log = ChangeLog(os.path.join(out_dir, "alerts")), ChangeLog(os.path.join(out_dir, "reported_days"))

    def log_and_alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        daily_log(batch, batch_id)
        daily = current_rows(spark, table, ["day", "je_number"], upto=batch_id)
        due = daily.select("day").distinct().where(F.col("day") < daily.select(F.max("day")).scalar())
        if batch_id > 0 and log_exists(spark, days_log.path):
            due = due.join(read_log(spark, days_log.path).where(F.col(BATCH) < batch_id), "day", "left_anti")
        days_log(due, batch_id)
        reported = read_log(spark, days_log.path).where(F.col(BATCH) == batch_id).select("day")
        alerts_log(_alerts(daily).join(reported, "day", "left_semi"), batch_id)

    return start_job(agg.writeStream.outputMode("update").foreachBatch(log_and_alert), out_dir, available_now)


def _alerts(daily: DataFrame) -> DataFrame:
    upto = Window.partitionBy("je_number").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        "day",
        "je_number",
        _exact(F.sum("sum_money").over(upto), F.sum("bad_lines").over(upto)).alias("total_amount"),
    )
    return running.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.lit(0)))


def imbalance_alerts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per arrival day, the journals touched that day whose cumulative total up to the end of
    the day is not zero (or cannot be computed): ``day, je_number, total_amount``.

    The running total is a window over one row per (journal, day), so even a journal that
    receives lines every day has one row per day in its partition, not one per line.
    """
    return _alerts(current_rows(spark, _paths(out_dir)[1], ["day", "je_number"]))


def emitted_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts emitted so far, one row per completed day and journal out of balance."""
    return read_log(spark, os.path.join(out_dir, "alerts")).drop(BATCH)


# --- per-extract row counts ------------------------------------------------------------


def start_row_count_audit(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep rows in, kept, flagged empty and passing the strict check per extract."""
    empty = rows.empty_row(lines)
    agg = lines.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~empty).alias("rows_kept"),
        F.count_if(empty).alias("rows_flagged"),
        F.count_if(rows.required_present(lines, REQUIRED_FIELDS)).alias("rows_strict"),
    )
    return _logged(agg, ["extract_id"], out_dir, available_now)


def row_count_audit_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-extract row counts: rows in, kept, flagged empty and strict."""
    return current_rows(spark, _paths(out_dir)[1], ["extract_id"])


# --- daily arrival counts --------------------------------------------------------------


def start_daily_line_counts(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep line and empty-line counts per arrival day and extract.

    Distinct counts are not incremental, so state is kept per (day, extract); the number of
    extracts per day is counted when the table is read.
    """
    empty = rows.empty_row(lines)
    agg = lines.groupBy(arrival_day(F.col("received_at")).alias("day"), "extract_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(empty).alias("n_empty")
    )
    return _logged(agg, ["day", "extract_id"], out_dir, available_now)


def daily_line_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """``window_start`` (midnight UTC), ``n_lines``, ``n_extracts``, ``n_empty`` per day."""
    per_extract = current_rows(spark, _paths(out_dir)[1], ["day", "extract_id"])
    return per_extract.groupBy("day").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_extracts"),
        F.sum("n_empty").cast("bigint").alias("n_empty"),
    ).select(
        F.timestamp_seconds(F.unix_date("day").cast("long") * F.lit(86400)).alias("window_start"),
        "n_lines",
        "n_extracts",
        "n_empty",
    )


# --- stateless line streams ------------------------------------------------------------


def start_missing_critical_rows(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each arriving line missing a critical field, once."""
    return _appended(missing_critical_lines(lines), out_dir, available_now)


def start_extract_ingest(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Clean each arriving line and append it to the cleaned journal, exactly once.

    The whole-table currency rule cannot run on a stream and is left out.
    """
    return _appended(clean_lines(lines).select(*JOURNAL_COLUMNS), out_dir, available_now)


def sink_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that a stateless job has appended so far."""
    return read_log(spark, _paths(out_dir)[1]).drop(BATCH)


# --- landed extracts -------------------------------------------------------------------


def start_landed_extract_load(text_lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Parse each landed extract as it arrives and append its journal rows.

    Each micro-batch holds whole files, and a file is one extract, so an extract is loaded
    whole in one batch; the batch's rows are written under its batch partition.
    """
    log = ChangeLog(_paths(out_dir)[1], lambda batch, _: load_journal_records(batch))
    return start_job(text_lines.writeStream.foreachBatch(log), out_dir, available_now)


def landed_extract_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All journal rows loaded from landed extracts so far."""
    return read_log(spark, _paths(out_dir)[1]).drop(BATCH)


# --- catalog requests ------------------------------------------------------------------


def start_catalog_requests(
    requests: DataFrame, catalog: DataFrame, out_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Apply catalog requests as they arrive, in seq order despite late arrivals.

    Each micro-batch is appended to a request log. For every key the batch touches, the
    requests from the key's earliest newly arrived seq onwards are replayed, starting from
    the state the key had just before that seq (read from the status log, or the catalog if
    the key had no earlier request). A late request therefore re-judges the later requests
    of its key, while requests before it keep their logged status; the latest logged status
    of each request is the one a full replay in seq order gives. A key touched in every
    micro-batch is replayed only from its new requests on, not from the beginning.

    The catalog itself is kept current in a log of its own: the first micro-batch stores it
    whole, later ones the records they touch (see :func:`catalog_state`).
    """
    request_log = os.path.join(out_dir, "requests")
    status_log = _paths(out_dir)[1]

    def replay_touched(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        new = batch.select("seq", "action", "name", "description")
        ChangeLog(request_log)(new, batch_id)
        seen = read_log(spark, request_log).where(F.col(BATCH) <= batch_id).drop(BATCH)
        starts = new.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("seq").alias("_from"))
        tail = seen.join(starts, "name").where(F.col("seq") >= F.col("_from")).drop("_from")

        start_catalog = catalog.join(starts, "name", "left_semi")
        if batch_id > 0 and log_exists(spark, status_log):
            logged = current_rows(spark, status_log, ["seq"], upto=batch_id - 1)
            before = (
                logged.join(starts, "name")
                .where(F.col("seq") < F.col("_from"))
                .groupBy("name")
                .agg(F.max_by(F.struct("present_after", "description_after"), "seq").alias("_state"))
            )
            carried = before.where(F.col("_state.present_after")).select(
                "name", F.col("_state.description_after").alias("description")
            )
            start_catalog = start_catalog.join(before, "name", "left_anti").unionByName(carried)

        unnamed = new.where(F.col("name").isNull())
        return keyed.replay_with_state(start_catalog, tail.unionByName(unnamed))

    def records_after(batch: DataFrame, batch_id: int) -> DataFrame:
        judged = read_log(batch.sparkSession, status_log).where((F.col(BATCH) == batch_id) & F.col("name").isNotNull())
        last = judged.groupBy("name").agg(F.max_by(F.struct("present_after", "description_after"), "seq").alias("_last"))
        touched = last.select(
            "name", F.col("_last.description_after").alias("description"), F.col("_last.present_after").alias("present")
        )
        if batch_id > 0:
            return touched
        return touched.unionByName(catalog.join(last, "name", "left_anti").select("name", "description", F.lit(True).alias("present")))

    statuses = ChangeLog(status_log, replay_touched, keys=["seq"], snapshot_every=SNAPSHOT_EVERY)
    records = ChangeLog(_catalog_path(out_dir), records_after, keys=["name"], snapshot_every=SNAPSHOT_EVERY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        statuses(batch, batch_id)
        records(batch, batch_id)

    return start_job(requests.writeStream.foreachBatch(apply), out_dir, available_now)


def _catalog_path(out_dir: str) -> str:
    return os.path.join(out_dir, "catalog")


def catalog_request_statuses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest status of every request: ``seq, action, name, status, description_after``."""
    latest = current_rows(spark, _paths(out_dir)[1], ["seq"])
    return latest.select("seq", "action", "name", "status", "description_after")


def catalog_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The catalog as the requests seen so far leave it: ``name, description``."""
    return current_rows(spark, _catalog_path(out_dir), ["name"]).where("present").select("name", "description")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that had landed; re-raise its
    failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
