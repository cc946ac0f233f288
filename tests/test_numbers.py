"""Amount reading and number formatting."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerprep.functions.amounts import amount_value, coerced_amount, is_zeroed_amount, money


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_coerce_amount_cases(spark):
    values = [None, "", "abc", "1,234.50", "(100)", "$5", " 12 ", "1e3", "NaN", "12345e-2", "Infinity", "-Infinity", "#REF!", "5.", "12d"]
    got = _one(spark, coerced_amount, values)
    assert got[:6] == [0.0] * 6
    assert got[6] == 12.0 and got[7] == 1000.0 and math.isnan(got[8])
    assert got[9] == 123.45 and got[10] == math.inf and got[11] == -math.inf
    assert got[12] == 0.0 and got[13] == 5.0 and got[14] == 0.0


def test_zeroed_amounts(spark):
    values = [None, "", "  ", "abc", "1,234.50", "NaN", "12", "(100.00)"]
    assert _one(spark, is_zeroed_amount, values) == [False, False, False, True, True, False, False, True]


def test_coerce_is_idempotent(spark):
    values = ["1.5", "abc", "NaN", "1e-4", "12345678.9"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(coerced_amount(F.col("v")).alias("v"))
    twice = once.select(coerced_amount(F.col("v")).alias("v"))
    assert [r.v for r in once.collect()][:2] == [r.v for r in twice.collect()][:2]
    assert str(once.collect()) == str(twice.collect())


def _half_up(x: float, p: int) -> str:
    q = Decimal(repr(x)).quantize(Decimal(1).scaleb(-p), rounding=ROUND_HALF_UP)
    text = f"{q:.{p}f}"
    if x < 0 and not text.startswith("-"):
        text = "-" + text
    return text


@pytest.mark.parametrize(
    "value, expected",
    [(0.1 + 0.2, Decimal("0.30")), (2.675, Decimal("2.68")), (-2.675, Decimal("-2.68")), (1e17, None), (float("nan"), None)],
)
def test_money(spark, value, expected):
    assert _one(spark, money, [value], "double") == [expected]


def test_amount_value_is_null_without_number(spark):
    assert _one(spark, amount_value, ["x", None, "1"]) == [None, None, 1.0]


def _plain_double_text(x: float) -> str:
    """The double-to-text rule in plain Python: shortest digits that read back as ``x``,
    plain notation for 0.001 <= |x| < 10^7 (at least one decimal), else ``d.dddEn``."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    d = Decimal(repr(x))
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        text = format(abs(d), "f")
        text = text + ".0" if "." not in text else text.rstrip("0")
        return sign + (text + "0" if text.endswith(".") else text)
    digits = "".join(map(str, d.as_tuple().digits)).rstrip("0") or "0"
    exponent = d.as_tuple().exponent + len(d.as_tuple().digits) - 1
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"
