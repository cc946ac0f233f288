"""Jobs that write tables: outputs, counts and laws."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from ledgerprep.operators import audit, missing, repair, rows
from ledgerprep.plans import jobs
from ledgerprep.schema import JOURNAL_COLUMNS, JOURNAL_FIELDS, JOURNAL_SCHEMA
from ledgerprep.sources.tables import journal_lines, read_table


def test_empty_rows_job_counts(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="job-")
    kept = jobs.empty_rows_job(spark, odd_dir, out)
    counts = spark.read.parquet(os.path.join(out, "row_counts")).collect()[0]
    lines = journal_lines(spark, odd_dir)
    assert counts.rows_in == lines.count()
    assert counts.rows_kept == kept.count() == rows.drop_empty_rows(lines).count()


def test_cleaning_run_outputs(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="job-")
    journal = jobs.journal_cleaning_run(spark, odd_dir, out)
    assert journal.columns == list(JOURNAL_COLUMNS)
    types = dict(journal.dtypes)
    assert (types["period"], types["effective_date"], types["entry_date"], types["functional_amount"]) == (
        "date",
        "date",
        "date",
        "string",
    )
    for name in ("critical_fields", "null_profile", "imbalanced_journals", "row_counts", "records"):
        assert os.path.isdir(os.path.join(out, name)), name
    records = spark.read.text(os.path.join(out, "records"))
    assert records.count() == journal.count()
    first = json.loads(records.first().value)
    assert list(first) == list(JOURNAL_COLUMNS)
    kept = rows.drop_empty_rows(journal_lines(spark, odd_dir))
    imbalanced = spark.read.parquet(os.path.join(out, "imbalanced_journals"))
    expected = audit.imbalanced_journals(kept)
    assert imbalanced.exceptAll(expected).count() == 0 and expected.exceptAll(imbalanced).count() == 0
    critical = {tuple(r) for r in spark.read.parquet(os.path.join(out, "critical_fields")).collect()}
    assert critical == {tuple(r) for r in audit.critical_field_report(kept).collect()}
    written_profile = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "null_profile")).collect())
    numeric_profile = sorted(tuple(r) for r in audit.null_profile(missing.fill_currency(missing.clean_lines(kept))).collect())
    assert written_profile == numeric_profile


def test_handle_missing_job_is_idempotent_shape(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="job-")
    cleaned = jobs.handle_missing_job(spark, sf_tiny, out)
    assert cleaned.count() == journal_lines(spark, sf_tiny).count()
    assert cleaned.columns == list(JOURNAL_COLUMNS)


def test_repair_run(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="job-")
    journal = jobs.journal_repair_run(spark, odd_dir, out)
    assert journal.columns == [*JOURNAL_COLUMNS, "repairs"]
    assert journal.count() == journal.select("extract_id", "row_num").distinct().count() > 0
    record = spark.read.parquet(os.path.join(out, "repairs"))
    assert record.count() == sum(len(r.repairs) for r in journal.select("repairs").collect()) > 0
    balance = {r.stage: r.n_journals for r in spark.read.parquet(os.path.join(out, "balance")).collect()}
    assert balance["after"] == audit.imbalance_count(journal).first()[0] < balance["before"]
    again = repair.repaired_lines(repair.repaired_values(journal.drop("repairs"), read_table(spark, odd_dir, "business_units")))
    assert again.where("size(repairs) > 0").count() == 0


def test_preview(spark, sf_tiny):
    assert jobs.preview_job(spark, sf_tiny, 0).count() == 0
    got = jobs.preview_job(spark, sf_tiny, 5).collect()
    assert len(got) == 5
    record = json.loads(got[0].record)
    assert record["extract_id"] == got[0].extract_id and list(record) == list(JOURNAL_COLUMNS)
    with pytest.raises(ValueError):
        jobs.preview_job(spark, sf_tiny, -1)


def test_json_records_keep_nulls(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="job-")
    records = jobs.json_records_job(spark, odd_dir, out)
    assert records.count() == journal_lines(spark, odd_dir).count()
    sample = [json.loads(r.record) for r in records.limit(50).collect()]
    assert all(len(s) == len(JOURNAL_COLUMNS) for s in sample)


def _stored_and_text_bytes(spark, folder) -> tuple[int, int]:
    stored = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.startswith("part-"))
    return stored, spark.read.text(folder).selectExpr("sum(octet_length(value))").first()[0]


def test_json_records_are_stored_compressed(spark, sf_tiny, tmp_path):
    jobs.json_records_job(spark, sf_tiny, str(tmp_path))
    stored, text = _stored_and_text_bytes(spark, str(tmp_path / "records"))
    assert 0 < stored < text / 3


def test_cleaning_run_stores_records_compressed(spark, sf_tiny, tmp_path):
    jobs.journal_cleaning_run(spark, sf_tiny, str(tmp_path))
    stored, text = _stored_and_text_bytes(spark, str(tmp_path / "records"))
    assert 0 < stored < text / 3


def test_redelivery_merge_is_repeatable(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    out = tempfile.mkdtemp(prefix="job-")
    first = jobs.journal_redelivery_merge(spark, folder, out)
    before = sorted(tuple(r) for r in first.groupBy("extract_id").count().collect())
    again = jobs.journal_redelivery_merge(spark, folder, out)
    assert sorted(tuple(r) for r in again.groupBy("extract_id").count().collect()) == before
    extracts = spark.read.parquet(os.path.join(folder, "ledger_extracts.parquet"))
    winners = again.select("extract_id").distinct().join(extracts, "extract_id")
    assert winners.groupBy("file_name").count().where("count > 1").count() == 0
    assert winners.select("file_name").distinct().count() == extracts.where("status = 'loaded'").select("file_name").distinct().count()


def test_redelivery_merge_brings_buckets_together(spark, tmp_path):
    """A bucket's lines come from several input files but are written by one task."""
    fields = ["A"] * len(JOURNAL_FIELDS)
    lines = spark.createDataFrame([(e, r, None, *fields) for r in range(8) for e in (1, 2, 3)], JOURNAL_SCHEMA)
    lines.repartition(8, "row_num").write.parquet(str(tmp_path / "journal_lines.parquet"))
    extracts = spark.createDataFrame([(e, f"file{e}", None) for e in (1, 2, 3)], "extract_id long, file_name string, received_at timestamp")
    extracts.write.parquet(str(tmp_path / "ledger_extracts.parquet"))
    assert jobs.journal_redelivery_merge(spark, str(tmp_path), str(tmp_path / "out")).count() == 24
    buckets = [d for d in (tmp_path / "out" / "journal").iterdir() if d.is_dir()]
    assert buckets and all(len(list(d.glob("part-*"))) == 1 for d in buckets)


def test_quarantine_split(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="job-")
    quarantined = jobs.quarantine_job(spark, odd_dir, out)
    clean = spark.read.parquet(os.path.join(out, "lines", "outcome=clean"))
    kept = rows.drop_empty_rows(journal_lines(spark, odd_dir))
    assert clean.count() + quarantined.count() == kept.count()
    assert clean.where("size(reasons) > 0").count() == quarantined.where("size(reasons) = 0").count() == 0
    assert quarantined.exceptAll(audit.quarantine_bad_lines(journal_lines(spark, odd_dir))).count() == 0


def test_quarantine_writes_do_not_sort_lines(spark, sf_tiny, tmp_path, monkeypatch):
    """A write split by a column sorts whole lines in every task."""
    write, split_by = jobs._write, []

    def noted(df, path, mode="overwrite", partition_by=None, **options):
        split_by.append(partition_by)
        write(df, path, mode, partition_by, **options)

    monkeypatch.setattr(jobs, "_write", noted)
    jobs.quarantine_job(spark, sf_tiny, str(tmp_path))
    assert split_by and not any(split_by)
    outcomes = {r.outcome for r in spark.read.parquet(str(tmp_path / "lines")).select("outcome").distinct().collect()}
    assert outcomes == {"clean", "quarantine"}


def test_redelivery_upsert_rewrites_only_touched_buckets(spark, data_root):
    from pyspark.sql import functions as F

    from ledgerprep.operators.redelivery import merge_deliveries, winning_extracts

    folder = os.path.join(data_root, "sf0.1")
    lines = journal_lines(spark, folder)
    extracts = spark.read.parquet(os.path.join(folder, "ledger_extracts.parquet")).select("extract_id", "file_name", "received_at")
    ids = sorted(r.extract_id for r in lines.select("extract_id").distinct().collect())
    first, later = ids[: len(ids) // 2], ids[len(ids) // 2 :]
    table = os.path.join(tempfile.mkdtemp(prefix="job-"), "journal")
    step1 = merge_deliveries(lines.where(F.col("extract_id").isin(first)), extracts.where(F.col("extract_id").isin(first)))
    step1.write.partitionBy("file_bucket").parquet(table)
    step2 = merge_deliveries(lines.where(F.col("extract_id").isin(later)), extracts, spark.read.parquet(table))
    step2.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_bucket").parquet(table)
    result = spark.read.parquet(table).select(*lines.columns)
    expected = lines.join(winning_extracts(extracts).select("extract_id"), "extract_id", "left_semi").select(*lines.columns)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_landed_load_is_incremental_and_rerunnable(spark, sf_small):
    out = tempfile.mkdtemp(prefix="job-")
    first = sorted(tuple(r) for r in jobs.landed_extract_load(spark, sf_small, out).collect())
    again = sorted(tuple(r) for r in jobs.landed_extract_load(spark, sf_small, out).collect())
    assert first == again and len(first) > 0
    status = spark.read.parquet(os.path.join(out, "extract_status"))
    assert status.count() == status.select("extract_id").distinct().count()


def test_handle_missing_job_values(spark, tmp_path):
    given = {
        (1, 1): {"period": None, "effective_date": "2024-03-15", "entry_date": "2024-03-16 10:00", "functional_amount": " 12.5 ", "source": None},
        (1, 2): {"period": "P03", "effective_date": "x", "entry_date": "03/16/2024", "functional_amount": "abc", "preparer_id": None},
    }
    lines = spark.createDataFrame(
        [(e, r, None, *[v.get(c, "USD" if c == "functional_currency_code" else "A") for c in JOURNAL_FIELDS]) for (e, r), v in given.items()],
        JOURNAL_SCHEMA,
    )
    lines.write.parquet(str(tmp_path / "journal_lines.parquet"))
    got = {r.row_num: r for r in jobs.handle_missing_job(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert (got[1].period, str(got[1].entry_date), got[1].functional_amount, got[1].source) == ("202403", "2024-03-16", 12.5, "Unknown")
    assert (got[2].period, got[2].entry_date, got[2].functional_amount, got[2].preparer_id) == ("P03", None, 0.0, "Unknown")
    assert {r.functional_currency_code for r in got.values()} == {"USD"}
    imbalanced = spark.read.parquet(str(tmp_path / "out" / "imbalanced_journals")).collect()
    assert [(r.je_number, float(r.total_amount)) for r in imbalanced] == [("A", 12.5)]
