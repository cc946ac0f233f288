"""Rows as JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprep.functions.text import qcol

# NULL stays a JSON null instead of being dropped; dates are ISO text.
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC, with microseconds only when there are any:
    ``2023-04-29T05:58:43Z``, ``2023-04-29T05:58:43.882000Z``. The result does not depend on
    the session time zone."""
    seconds = F.unix_seconds(ts)
    day, clock = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")), F.pmod(seconds, F.lit(86_400))
    time = F.format_string("T%02d:%02d:%02d", F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60)
    wall = F.concat(day.cast("string"), time)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.format_string(".%06d", micros)).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(wall, fraction, F.lit("Z")))


def json_record(df: DataFrame) -> Column:
    """One JSON object per row with every column as a key, in table order."""
    fields = []
    for field in df.schema.fields:
        c = qcol(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = iso_utc(c)
        fields.append(c.alias(field.name))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)
