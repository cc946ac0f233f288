"""Values and files that loading has to survive: long fields, repeated headers, empty tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerprep.functions.dates import parse_mixed_date
from ledgerprep.functions.records import iso_utc
from ledgerprep.plans import jobs
from ledgerprep.sources.csv_text import load_journal_records, split_csv_line

TEXT = "extract_id long, line_no int, line string"


def test_quoted_field_of_100_000_characters(spark):
    field = 'say ""hi"", ' * 8_400
    row = spark.createDataFrame([(f'1,"{field}",2',)], "line string").select(split_csv_line(F.col("line"))).first()
    assert row[0] == ["1", field.replace('""', '"'), "2"]


def test_repeated_canonical_header_and_header_without_records(spark):
    text = spark.createDataFrame([(1, 0, "Fiscal Year,Period,Period"), (1, 1, "2024,01,02"), (2, 0, "Fiscal Year,Period")], TEXT)
    rows = load_journal_records(text).collect()
    assert [(r.extract_id, r.row_num, r.fiscal_year, r.period) for r in rows] == [(1, 1, "2024", "01")]


def test_impossible_date_with_wide_spaces_has_no_month(spark):
    texts = spark.createDataFrame([("31  Feb 2024",), ("31st   Feb 2024",), ("due Feb 2024",)], "t string")
    assert [r[0] for r in texts.select(parse_mixed_date(F.col("t"))).collect()] == [None, None, dt.date(2024, 2, 1)]


def test_utc_text_in_a_zone_with_a_missing_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamps = spark.sql("select timestamp_micros(m) t from values (1710037800000000L), (-1L) v(m)")
        assert [r[0] for r in stamps.select(iso_utc(F.col("t"))).collect()] == ["2024-03-10T02:30:00Z", "1969-12-31T23:59:59.999999Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _tables(spark, folder, extracts, lines):
    spark.createDataFrame(extracts, "extract_id long, file_name string, received_at timestamp").write.mode("overwrite").parquet(f"{folder}/ledger_extracts.parquet")
    spark.createDataFrame(lines, "extract_id long, row_num long, je_number string").write.mode("overwrite").parquet(f"{folder}/journal_lines.parquet")


def test_redelivery_without_lines_clears_the_old_ones(spark, tmp_path):
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    _tables(spark, tmp_path, [(1, "a.csv", first), (2, "b.csv", first)], [(1, 1, "J1"), (2, 1, "J2")])
    assert jobs.journal_redelivery_merge(spark, str(tmp_path), str(tmp_path / "out")).count() == 2
    _tables(spark, tmp_path, [(1, "a.csv", first), (2, "b.csv", first), (3, "a.csv", later)], [(2, 1, "J2")])
    for _ in range(2):
        merged = jobs.journal_redelivery_merge(spark, str(tmp_path), str(tmp_path / "out"))
        assert [r.extract_id for r in merged.collect()] == [2]


def test_empty_tables_load_and_merge(spark, tmp_path):
    _tables(spark, tmp_path, [], [])
    spark.createDataFrame([], TEXT).write.parquet(f"{tmp_path}/extract_text.parquet")
    assert jobs.journal_redelivery_merge(spark, str(tmp_path)).count() == 0
    loaded = jobs.landed_extract_load(spark, str(tmp_path))
    assert loaded.count() == 0 and "functional_amount" in loaded.columns
