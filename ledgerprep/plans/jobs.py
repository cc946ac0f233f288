"""Jobs that clean the journal and persist results.

Each job reads the stored tables of a data folder, writes its tables as Parquet (JSON lines
for records) under ``output_dir`` and returns its main table read back from storage, so the
returned DataFrame is cheap to act on and carries no lineage back to the raw input. When no
``output_dir`` is given, a new folder under the session's shared work folder is used (see
:mod:`ledgerprep.config`).

Findings are computed from the written cleaned table rather than by re-running the cleaning
plan, and counts that accompany a write are gathered with :class:`pyspark.sql.Observation`
during that write, so they cost no extra scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerprep.config import materialise, new_run_dir, table_exists
from ledgerprep.functions.numbers import format_grouped
from ledgerprep.functions.records import json_record
from ledgerprep.functions.text import qcol
from ledgerprep.operators import audit, keyed, missing, repair, rows
from ledgerprep.operators.dates import normalise_date_columns
from ledgerprep.operators.deliveries import counting_lines
from ledgerprep.operators.formatting import format_float_grouped
from ledgerprep.operators.missing import clean_lines
from ledgerprep.operators.redelivery import BUCKET, merge_deliveries
from ledgerprep.schema import CRITICAL_FIELDS, JOURNAL_COLUMNS
from ledgerprep.sources.csv_text import load_journal_records
from ledgerprep.sources.tables import journal_lines, read_table

# Lines of JSON in one compressed file.
RECORDS_PER_FILE = 1_000_000


def _folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir or new_run_dir(spark, job)


def _write(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, **options) -> None:
    writer = df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _write_rows(spark: SparkSession, made: list[tuple], schema: str, path: str) -> None:
    """Write a few rows that the job has counted as one small table."""
    _write(spark.createDataFrame(made, schema).coalesce(1), path)


def _write_records(table: DataFrame, path: str) -> None:
    """Write each row of ``table`` as one line of JSON, in gzip files.

    Plain JSON repeats all column names in every line, which takes many times the space of the
    table. A gzip file is read by one task, so each holds a bounded number of records.
    """
    records = table.select(json_record(table).alias("value"))
    records.write.mode("overwrite").options(compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def _read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A written table; with ``schema`` also one that holds no file yet."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _journal(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A written journal table read back with its columns in journal order."""
    written = _read(spark, path, schema)
    return written.select(*[c for c in JOURNAL_COLUMNS if c in written.columns])


# --- journal cleaning ------------------------------------------------------------------


def empty_rows_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drop empty journal lines, write the rest, and record rows in and rows kept.

    Both counts are observed while the kept rows are written: one scan of the input.
    Writes ``journal`` and ``row_counts`` (``rows_in, rows_kept``).
    """
    out = _folder(spark, "empty_rows", output_dir)
    lines = journal_lines(spark, data_dir)
    flagged = rows.flag_empty_rows(lines)
    counts = Observation("row_counts")
    observed = flagged.observe(
        counts, F.count(F.lit(1)).alias("rows_in"), F.count_if(~F.col(rows.EMPTY_FLAG)).alias("rows_kept")
    )
    _write(observed.where(~F.col(rows.EMPTY_FLAG)).drop(rows.EMPTY_FLAG), os.path.join(out, "journal"))
    measured = counts.get
    _write_rows(
        spark, [(measured["rows_in"], measured["rows_kept"])], "rows_in bigint, rows_kept bigint", os.path.join(out, "row_counts")
    )
    return _journal(spark, os.path.join(out, "journal"))


def format_dates_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Normalise period, effective date and entry date to dates and write the table."""
    out = _folder(spark, "format_dates", output_dir)
    _write(normalise_date_columns(journal_lines(spark, data_dir)), os.path.join(out, "journal"))
    return _journal(spark, os.path.join(out, "journal"))


def numeric_fields_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Format amounts as ``1,234.57`` display text and write the table."""
    out = _folder(spark, "numeric_fields", output_dir)
    formatted = format_float_grouped(journal_lines(spark, data_dir), ["functional_amount"], 2)
    _write(formatted, os.path.join(out, "journal"))
    return _journal(spark, os.path.join(out, "journal"))


def handle_missing_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the missing-value rules to every delivered line and write the cleaned journal
    with three findings: ``critical_fields``, ``null_profile`` and ``imbalanced_journals``.

    The findings read the written journal: the rules leave the critical fields untouched, so
    the critical-field counts equal those of the input.
    """
    out = _folder(spark, "handle_missing", output_dir)
    _write(missing.handle_missing(journal_lines(spark, data_dir)), os.path.join(out, "journal"))
    cleaned = _journal(spark, os.path.join(out, "journal"))
    _write_findings(spark, cleaned, out)
    return cleaned


def _write_findings(spark: SparkSession, cleaned: DataFrame, out: str) -> None:
    """Critical fields and null profile (both from one aggregate of ``cleaned``) and
    unbalanced journals."""
    counts_path = os.path.join(out, "null_counts")
    _write(audit.null_counts(cleaned), counts_path)
    counts = _read(spark, counts_path)
    _write(audit.critical_report_from_counts(counts, cleaned.columns), os.path.join(out, "critical_fields"))
    _write(audit.null_profile_from_counts(counts), os.path.join(out, "null_profile"))
    _write(audit.imbalanced_journals(cleaned), os.path.join(out, "imbalanced_journals"))


def _display(cleaned: DataFrame, kept: DataFrame) -> DataFrame:
    """Cleaned lines as stored: the currency rule judged over ``kept``, amounts as text."""
    return missing.fill_currency(cleaned, judged_over=kept).withColumn(
        "functional_amount", format_grouped(F.col("functional_amount"), 2)
    )


def journal_cleaning_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end cleaning of all delivered journal lines.

    Writes ``journal`` (amounts as display text), ``records`` (one JSON object per cleaned
    line), and the findings ``row_counts``, ``critical_fields``, ``null_profile`` and
    ``imbalanced_journals`` (exact, from the amounts before they are formatted).

    The journal is written once: the whole-table currency rule is a small aggregate over the
    kept lines that runs first, and row counts and NULLs are observed during the write.
    Critical fields are counted as delivered, so a date that cannot be read is not missing.
    """
    out = _folder(spark, "journal_cleaning", output_dir)
    lines = journal_lines(spark, data_dir)
    delivered, stored = Observation("delivered"), Observation("stored")
    empty = rows.empty_row(lines)
    counts = {
        "rows_in": F.count(F.lit(1)),
        "rows_kept": F.count_if(~empty),
        "rows_flagged": F.count_if(empty),
        "rows_strict": F.count_if(rows.required_present(lines)),
    }
    critical = [c for c in CRITICAL_FIELDS if c in lines.columns]
    gaps = [F.count_if(~empty & qcol(c).isNull()).alias(c) for c in critical]
    kept = rows.drop_empty_rows(lines)
    display = _display(clean_lines(lines.observe(delivered, *[n.alias(c) for c, n in counts.items()], *gaps)), kept)
    nulls = [F.count_if(qcol(c).isNull()).alias(c) for c in display.columns]
    _write(display.observe(stored, *nulls), os.path.join(out, "journal"))

    measured = delivered.get
    _write_rows(spark, [tuple(measured[c] for c in counts)], ", ".join(f"{c} bigint" for c in counts), os.path.join(out, "row_counts"))
    missing_fields = [(c, "null", measured[c]) for c in critical if measured[c]]
    if "fiscal_year" not in lines.columns:
        missing_fields.append(("fiscal_year", "column_absent", measured["rows_kept"]))
    _write_rows(spark, missing_fields, "column_name string, issue string, n_rows bigint", os.path.join(out, "critical_fields"))
    profile = [(c, stored.get[c]) for c in display.columns if stored.get[c]]
    _write_rows(spark, profile, "column_name string, null_count bigint", os.path.join(out, "null_profile"))

    journal = _journal(spark, os.path.join(out, "journal"))
    _write(audit.imbalanced_journals(kept), os.path.join(out, "imbalanced_journals"))
    _write_records(journal, os.path.join(out, "records"))
    return journal


def incremental_cleaning_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean only the landed extracts that the cleaned journal does not hold yet.

    Rules are those of :func:`journal_cleaning_run`; the currency rule is judged over the
    lines loaded before and the new ones together. New lines are appended to ``journal``
    under the run's own partition and the extracts are then marked in ``extract_status``.
    Readers keep lines of marked runs only, so a run that stopped half-way is repeated by the
    next one and no line is stored twice. Returns the cleaned lines of all landed extracts.
    """
    out = _folder(spark, "incremental_cleaning", output_dir)
    journal_path, status_path = os.path.join(out, "journal"), os.path.join(out, "extract_status")
    run = uuid.uuid4().hex
    landed = read_table(spark, data_dir, "ledger_extracts").where("status = 'landed'").select("extract_id", "received_at").distinct()
    new = landed
    if table_exists(spark, status_path):
        new = landed.join(_read(spark, status_path), "extract_id", "left_anti")
    new = materialise(new)
    text = read_table(spark, data_dir, "extract_text").select("extract_id", "line_no", "line")
    # Parsed once, although the currency rule and the cleaning both read the records.
    records = materialise(load_journal_records(text.join(new, "extract_id", "left_semi")).join(new, "extract_id"))
    loaded = rows.drop_empty_rows(journal_lines(spark, data_dir)).select("functional_currency_code")
    kept = loaded.unionByName(rows.drop_empty_rows(records).select("functional_currency_code"))
    cleaned = _display(clean_lines(records), kept).select(*JOURNAL_COLUMNS).withColumn("load_run", F.lit(run))
    _write(cleaned, journal_path, mode="append", partition_by=["load_run"])
    _write(new.select("extract_id", F.lit("loaded").alias("status"), F.lit(run).alias("load_run")), status_path, mode="append")
    committed = _read(spark, status_path).join(landed, "extract_id", "left_semi").select("extract_id", "load_run")
    stored = _read(spark, journal_path, cleaned.schema).join(committed, ["extract_id", "load_run"], "left_semi")
    return stored.select(*JOURNAL_COLUMNS)


def json_records_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every journal line as one JSON object per line, in gzip files; return
    ``extract_id, row_num, record`` read back from them."""
    out = _folder(spark, "json_records", output_dir)
    lines = journal_lines(spark, data_dir)
    _write_records(lines, os.path.join(out, "records"))
    written = spark.read.text(os.path.join(out, "records"))
    return written.select(
        F.get_json_object("value", "$.extract_id").cast("bigint").alias("extract_id"),
        F.get_json_object("value", "$.row_num").cast("bigint").alias("row_num"),
        F.col("value").alias("record"),
    )


def preview_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` journal lines as JSON records, for a quick look; ``n = 0`` gives no
    rows and a negative ``n`` is an error. Which rows come back is not specified."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    head = journal_lines(spark, data_dir).limit(n)
    return head.select("extract_id", "row_num", json_record(head).alias("record"))


def quarantine_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split non-empty lines into clean ones and a quarantine with ``reasons``; returns the
    quarantine read back.

    Every line is written once, to the part of ``lines`` named by its ``outcome``: ``clean`` or
    ``quarantine``. Each part has a write of its own, because one write of both would first sort
    whole lines by outcome.
    """
    out = os.path.join(_folder(spark, "quarantine", output_dir), "lines")
    judged = audit.with_quarantine_reasons(journal_lines(spark, data_dir))
    # Clean lines have no reasons, so they need not be worked out again for the column.
    clean = judged.where(F.size("reasons") == 0).withColumn("reasons", F.array().cast("array<string>"))
    _write(clean, os.path.join(out, "outcome=clean"))
    _write(judged.where(F.size("reasons") > 0), os.path.join(out, "outcome=quarantine"))
    return _read(spark, os.path.join(out, "outcome=quarantine"), judged.schema).select("extract_id", "row_num", "reasons")


# --- landed extracts and redeliveries --------------------------------------------------


def landed_extract_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse landed CSV extracts, append their lines to the journal table and mark each
    extract loaded. Returns the loaded lines: ``extract_id, row_num`` and the 18 fields.

    Loading is incremental and safe to re-run: extracts already marked in
    ``extract_status`` are skipped; a run writes its lines under its own ``load_run``
    partition and only then marks its extracts with that run. Readers keep lines of marked
    runs only, so a run that stops before marking leaves nothing visible, and its extracts
    are loaded again by the next run.
    """
    out = _folder(spark, "landed_load", output_dir)
    journal_path, status_path = os.path.join(out, "journal"), os.path.join(out, "extract_status")
    run = uuid.uuid4().hex
    text = read_table(spark, data_dir, "extract_text").select("extract_id", "line_no", "line")
    if table_exists(spark, status_path):
        text = text.join(_read(spark, status_path).select("extract_id"), "extract_id", "left_anti")
    records = load_journal_records(text).withColumn("load_run", F.lit(run))
    _write(records, journal_path, mode="append", partition_by=["load_run"])
    marked = text.where(F.col("line_no") == 0).select("extract_id").distinct()
    _write(marked.withColumn("status", F.lit("loaded")).withColumn("load_run", F.lit(run)), status_path, mode="append")
    committed = _read(spark, status_path).select("load_run").distinct()
    return _read(spark, journal_path, records.schema).join(committed, "load_run", "left_semi").drop("load_run")


def journal_redelivery_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep only the latest delivery of each extract file in the journal table.

    The winner per ``file_name`` is the extract with the latest ``received_at`` (ties to
    the larger id). The table is partitioned by a hash bucket of the file name and written
    with dynamic partition overwrite, so an upsert replaces exactly the buckets of the files
    it delivers. Running the merge again, or with deliveries in any order, gives the same
    table.
    """
    out = _folder(spark, "redelivery", output_dir)
    table = os.path.join(out, "journal")
    extracts = read_table(spark, data_dir, "ledger_extracts").select("extract_id", "file_name", "received_at")
    lines = journal_lines(spark, data_dir)
    existing = _read(spark, table) if table_exists(spark, table) else None
    merged = merge_deliveries(lines, extracts, existing)
    # Writing sorts each task's lines by bucket. Brought together by bucket first, in parts of
    # bounded size, a task sorts few lines however large its input files are.
    _write(merged.hint("rebalance", BUCKET), table, partition_by=[BUCKET], partitionOverwriteMode="dynamic")
    # Rows without an extract only stand for buckets whose files have no lines left.
    return _journal(spark, table, merged.schema).where(F.col("extract_id").isNotNull())


def journal_repair_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Repair the delivered journal before it is cleaned, with a record of every repair.

    Takes the non-empty lines of each file's latest delivery, copies once. Writes ``journal``
    (repaired lines and the names of their changed columns), ``repairs`` (old and new value of
    every change), ``balance`` (journals out of balance before and after) and ``repeated_lines``
    (delivered lines that have copies).
    """
    out = _folder(spark, "journal_repair", output_dir)
    delivered = journal_lines(spark, data_dir)
    _write(audit.duplicate_line_report(delivered), os.path.join(out, "repeated_lines"))
    repeated = _read(spark, os.path.join(out, "repeated_lines")).select("extract_id", "row_num")
    counting = counting_lines(delivered, read_table(spark, data_dir, "ledger_extracts"))
    lines = rows.repeated_once(rows.drop_empty_rows(counting), repeated)
    checked = repair.repaired_values(lines, read_table(spark, data_dir, "business_units"))
    _write(checked, os.path.join(out, "checked"))
    checked = _read(spark, os.path.join(out, "checked"), checked.schema)
    _write(repair.repair_record(checked), os.path.join(out, "repairs"))
    _write(repair.repaired_lines(checked), os.path.join(out, "journal"))
    journal = _read(spark, os.path.join(out, "journal"))
    before, after = audit.imbalance_count(checked), audit.imbalance_count(journal)
    stages = before.select(F.lit("before").alias("stage"), "n_journals").unionByName(after.select(F.lit("after").alias("stage"), "n_journals"))
    _write(stages, os.path.join(out, "balance"))
    return journal


# --- catalog ---------------------------------------------------------------------------


def _catalog_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    catalog = read_table(spark, data_dir, "account_catalog").select("name", "description")
    requests = read_table(spark, data_dir, "catalog_requests").select("seq", "action", "name", "description")
    return catalog, requests


def _catalog_batch(spark: SparkSession, job: str, result: keyed.BatchResult, output_dir: str | None) -> DataFrame:
    out = _folder(spark, job, output_dir)
    _write(result.statuses, os.path.join(out, "statuses"))
    _write(result.catalog, os.path.join(out, "catalog"))
    return _read(spark, os.path.join(out, "statuses"))


def keyed_insert_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the create requests; write statuses and the catalog with created records."""
    return _catalog_batch(spark, "keyed_insert", keyed.keyed_insert(*_catalog_inputs(spark, data_dir)), output_dir)


def keyed_update_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the update requests; write statuses and the catalog with new descriptions."""
    return _catalog_batch(spark, "keyed_update", keyed.keyed_update(*_catalog_inputs(spark, data_dir)), output_dir)


def keyed_delete_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the delete requests; write statuses and the catalog without deleted keys."""
    return _catalog_batch(spark, "keyed_delete", keyed.keyed_delete(*_catalog_inputs(spark, data_dir)), output_dir)


def catalog_request_replay(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply every catalog request in seq order; write each request's status and the catalog
    as it stands after the last request."""
    out = _folder(spark, "catalog_replay", output_dir)
    catalog, requests = _catalog_inputs(spark, data_dir)
    _write(keyed.replay_with_state(catalog, requests), os.path.join(out, "replayed"))
    replayed = _read(spark, os.path.join(out, "replayed"))
    _write(keyed.catalog_after_replay(catalog, replayed), os.path.join(out, "catalog"))
    return replayed.select("seq", "action", "name", "status", "description_after")

