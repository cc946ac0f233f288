"""Dropped lines against a plain loop over all documents."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerprep.llm.line_dedup import drop_repeated_lines, keep_bitmaps, repeated_lines, sorted_line_keys


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))


def without_repeats(docs: list[tuple]) -> set[tuple]:
    first: dict[str, int] = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10 and doc is not None:
                first[key(line)] = min(doc, first.get(key(line), doc))
    result = set()
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [s for s in lines if doc is None or first.get(key(s), doc) == doc]
        result.add((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(8)
    lines = ["", " ", "ééééééééé", "éééééééééé", "123456789", "1234567890", "\t A shared Line\r", "a SHARED line", "\x0bend of text "]
    lines += [f"line number {i}" for i in range(150)]
    docs = [(i * 11 % 997, "\n".join(pick.choice(lines) for _ in range(pick.randint(1, 25)))) for i in range(200)]
    docs += [(5000, None), (5001, ""), (5002, "\n\n"), (5003, "only here, twice\n" * 2), (-3, "a shared line"), (None, "a shared line\nx")]
    return docs + [(6000, "\n".join(pick.choice(lines) for _ in range(30_000)))]


@pytest.fixture(params=["true", "false"])
def merged_partitions(spark, request):
    """With and without merging small partitions, so that lines also spread over several."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, request.param)
    yield request.param == "true"
    spark.conf.unset(setting)


def test_equals_a_plain_loop(spark, made_up, merged_partitions):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in made_up], "doc_id long, text string, keep string, line int").repartition(6)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {tuple(r) for r in got.collect()} == without_repeats(made_up)


def test_a_line_that_every_document_holds(spark, merged_partitions):
    docs = spark.range(1, 5001).selectExpr("id * 3 doc_id", "concat('everybody has this\n', id, ' is mine alone') text")
    ordered = sorted_line_keys(docs)
    holding = ordered.selectExpr("spark_partition_id() part", "high").groupBy("high").agg(F.countDistinct("part").alias("parts"))
    assert (holding.agg(F.max("parts")).first()[0] == 1) == merged_partitions
    dropped = repeated_lines(ordered)
    assert dropped.where("doc_id = 3").count() == 0
    assert dropped.where("line = 0").count() == dropped.count() == 4999


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "first line here\nx"), (1, "first line here\nx"), (1, "y\nfirst line here"), (2, "y\nfirst line here"), (2, "first line here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect())
    assert got == [(1, "first line here\nx", 0), (1, "first line here\nx", 0), (1, "y\nfirst line here", 0), (2, "", 1), (2, "y", 1)]
    assert keep_bitmaps(docs).count() == 2
    assert drop_repeated_lines(docs.limit(0)).count() == 0
