"""JSON records keep NULLs, escape text and write instants as UTC ISO-8601."""

from __future__ import annotations

import json

from ledgerprep.functions.records import json_record


def test_record_shape(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT 7L AS extract_id, timestamp'2023-04-29 05:58:43' AS a, "
            "timestamp'2023-04-29 05:58:43.000123' AS b, CAST(NULL AS TIMESTAMP) AS c, "
            "'tab\\tquote\"é' AS s, CAST(NULL AS STRING) AS n"
        )
        record = json.loads(df.select(json_record(df).alias("r")).collect()[0].r)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert list(record) == ["extract_id", "a", "b", "c", "s", "n"]
    assert record["extract_id"] == 7
    assert record["a"] == "2023-04-29T09:58:43Z"
    assert record["b"] == "2023-04-29T09:58:43.000123Z"
    assert record["c"] is None and record["n"] is None
    assert record["s"] == 'tab\tquote"é'
