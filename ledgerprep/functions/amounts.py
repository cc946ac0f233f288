"""Reading amount text as numbers.

An amount text has a value when, after trimming surrounding spaces, it spells a number:
an optional sign, digits with an optional decimal point, an optional exponent, or one of
``NaN``, ``Infinity`` and ``-Infinity``. Thousands separators, brackets and currency signs
are not numbers; the cleaning rules turn such text into 0.0 and the reports list it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^(NaN|Infinity|-Infinity)\z"

# Scale and precision of exact money sums: 16 integer digits and 2 decimals.
MONEY_TYPE = "decimal(18,2)"


def amount_value(c: Column) -> Column:
    """The number an amount text spells, as a double; NULL when it spells none.

    A column that is already numeric is taken as it is, so the rule is idempotent.
    """
    text = F.trim(c.cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def coerced_amount(c: Column) -> Column:
    """Amount as a double with missing or malformed text set to 0.0."""
    return F.coalesce(amount_value(c), F.lit(0.0))


def is_zeroed_amount(c: Column) -> Column:
    """True when the text is present (not blank) yet spells no number."""
    text = F.trim(c.cast("string"))
    return c.isNotNull() & (text != F.lit("")) & ~text.rlike(NUMBER_PATTERN)


def money(amount: Column) -> Column:
    """A double amount as exact money, ``decimal(18,2)``.

    The double is read through its shortest decimal text and rounded half away from zero.
    NaN, infinities and values beyond 16 integer digits give NULL.
    """
    return amount.try_cast(MONEY_TYPE)


def exact_total(line_money: Column) -> Column:
    """Aggregate: exact sum of money values, NULL if any line or the sum is unusable.

    A line that could not become money (NaN, infinite, too large) poisons its group, so an
    unreadable journal is reported instead of being silently balanced.
    """
    total = F.sum(line_money).try_cast(MONEY_TYPE)
    return F.when(F.count_if(line_money.isNull()) == 0, total)
