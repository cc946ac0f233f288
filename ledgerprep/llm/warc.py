"""WARC archives: written by Spark's text writer, read by a Python data source.

The reader plans file partitions by size, reads a record's header first and decides there
whether the record is wanted: filters on record type, ids, address and digest are pushed
down, and the payload is skipped when a filter fails or the schema has no payload column.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerprep.llm.storage import files_in, resolve

# Payloads shorter than this are always stored, as a revisit record would not be smaller.
REVISIT_BYTES = 100

SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_PARTITION_BYTES = 64_000_000
_BATCH_BYTES = 4_000_000


def with_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """``pages`` with payload_digest and refers_to, the smallest ``key`` with an equal payload.

    refers_to is null for the page that holds the smallest key itself, for payloads below
    REVISIT_BYTES, and when no page of the group has a key. Rows that repeat the smallest
    key are each stored whole. Keys are counted per payload by partial aggregates before the
    join, so a payload shared by very many pages is one row there.
    """
    marked = pages.withColumn("payload_digest", F.sha2(F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8"), 256))
    large = F.octet_length(payload) >= REVISIT_BYTES
    firsts = marked.where(large).groupBy("payload_digest").agg(F.min(key).alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = marked.withColumn("shared", F.when(large, F.col("payload_digest")))
    # Small payloads never match; their own keys spread them over the join's partitions.
    joined = joined.withColumn("shared", F.coalesce("shared", F.concat(F.lit("-"), F.xxhash64(key, "payload_digest").cast("string"))))
    joined = joined.join(firsts.withColumnRenamed("payload_digest", "shared"), "shared", "left").drop("shared")
    return joined.withColumn("refers_to", F.when(F.col("refers_to") != F.coalesce(F.col(key), F.lit(-1)), F.col("refers_to")))


def _header(name: str, value: Column) -> Column:
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), safe)


def write_warc(
    pages: DataFrame, folder: str, key: str, url: str, payload: str, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip"
) -> None:
    """Write one WARC 1.1 record per row of ``pages`` (see :func:`with_revisits`) to ``folder``.

    Records are HTTP responses; a page with refers_to becomes a revisit record without
    payload, whose HTTP header still gives the payload's length. A null payload is empty and
    a null url is left out. Files are written by Spark, so any storage that Spark writes to
    will do, and a lost task is written again. With "gzip" each file is one gzip stream;
    "none" writes plain records, whose payloads a reader can seek past.
    """
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    content = F.coalesce(F.col(payload), F.lit(""))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"),
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, content))
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(urn(F.col(key)), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))),
        F.lit(f"WARC-Date: {date}"),
        _header("WARC-Target-URI", F.col(url)),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.concat(F.lit("WARC-Refers-To: "), urn(F.col("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.lit(""),
        block,
    )
    pages.select(record.alias("value")).write.options(lineSep="\r\n\r\n", compression=compression).text(folder)


class WarcFiles(InputPartition):
    """Files that one task reads."""

    def __init__(self, files: list[str]) -> None:
        super().__init__(files)
        self.files = files


class WarcReader(DataSourceReader):
    """Reads WARC files record by record, header first."""

    def __init__(self, path: str, schema: StructType) -> None:
        self._path = path
        self._schema = schema
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            if isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith)) and one.attribute[0] in _HEADERS:
                self._filters.append(one)
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        groups: list[list[str]] = []
        room = 0
        for name, size in files_in(self._path):
            if size > room or not groups:
                groups.append([])
                room = _PARTITION_BYTES
            groups[-1].append(name)
            room -= size
        return [WarcFiles(g) for g in groups] or [WarcFiles([])]

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, held = [], 0
        for file in partition.files:
            for row in read_records(file, "payload" in schema.names, self._wanted):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted(self, row: dict[str, object]) -> bool:
        for one in self._filters:
            value = row[one.attribute[0]]
            if value is None:
                return False
            if isinstance(one, EqualTo) and value != one.value:
                return False
            if isinstance(one, In) and value not in one.value:
                return False
            if isinstance(one, StringStartsWith) and not value.startswith(one.value):
                return False
        return True


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)`` once registered."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


def read_records(file: str, with_payload: bool = True, wanted=lambda row: True) -> Iterator[dict[str, object]]:
    """The records of one WARC file (plain or .gz) as dictionaries named like SCHEMA's columns."""
    store, path = resolve(file)
    source = io.BufferedReader(pa.PythonFile(store.open_input_file(path), mode="r"), 1 << 20)
    if path.endswith(".gz"):
        source = io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20)
    with source:
        while line := source.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"{file}: expected a record, found {line[:40]!r}")
                continue
            head = _fields(source)
            row: dict[str, object] = {name: head.get(field) for name, field in _HEADERS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
            row["payload_bytes"] = row["payload"] = None
            left = int(head["content-length"])
            if wanted(row):
                if head.get("content-type", "").startswith("application/http"):
                    size = [0]
                    left -= len(source.readline())
                    http = _fields(source, size)
                    left -= size[0]
                    row["payload_bytes"] = int(http.get("content-length", left))
                else:
                    row["payload_bytes"] = left
                if with_payload and row["record_type"] != "revisit":
                    row["payload"] = source.read(left)
                    left = 0
                yield row
            source.seek(left, io.SEEK_CUR)


def _fields(source: io.BufferedReader, size: list[int] | None = None) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name; their length in bytes is added to ``size``."""
    fields = {}
    while line := source.readline():
        if size is not None:
            size[0] += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_warc(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """The records of all WARC files in a folder; leave payload out of ``schema`` to skip payloads.

    Turns on filter pushdown to Python sources for the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(folder)
