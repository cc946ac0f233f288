"""Streaming sources: files landing in a folder, read in arrival order.

Each delivery (an extract's journal lines, a day's catalog requests, a landed CSV extract as
numbered text lines) lands as Parquet files. The file source picks files up oldest first, and its checkpoint records which files were taken, so a
restarted query neither skips nor repeats a file. Sub-folders are read recursively and the
schema is fixed up front: no inference, every journal field stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerprep.schema import JOURNAL_SCHEMA

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of ``landing_dir`` as a stream, oldest file first.

    A micro-batch takes every file that has landed unless ``max_files_per_trigger`` is set.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
        # Deliveries may be old when first seen (back-filled history); keep them all.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def journal_arrivals(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Journal lines as they land, with the stored journal schema."""
    return landing_stream(spark, landing_dir, JOURNAL_SCHEMA, max_files_per_trigger)


def request_arrivals(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Catalog requests as they land."""
    return landing_stream(spark, landing_dir, REQUEST_SCHEMA, max_files_per_trigger)


def landed_text_arrivals(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed CSV extracts as numbered text lines, one file per extract."""
    return landing_stream(spark, landing_dir, TEXT_LINE_SCHEMA, max_files_per_trigger)


def delivery_arrivals(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered extracts with their file names, as they are recorded."""
    return landing_stream(spark, landing_dir, DELIVERY_SCHEMA, max_files_per_trigger)
