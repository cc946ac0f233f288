"""Repairs of journal fields whose meaning is certain although their form is wrong.

Repairs touch the journal number, the business unit and the amount: what stray spaces, case,
hyphens, currency signs and thousands commas hide. Anything uncertain stays as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.amounts import amount_value
from ledgerprep.functions.text import qcol

REPAIRED_FIELDS = ("business_unit", "je_number", "functional_amount")

_NUMBER = r"\$?((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)"


def repaired_number(je_number: Column) -> Column:
    """A journal number in upper case without surrounding spaces."""
    return F.upper(F.trim(je_number))


def repaired_amount(amount: Column) -> Column:
    """Amount text such as ``-$1,234.50`` or ``(100.00)`` as a plain number; other text as it is.

    Text that already spells a number stays. Parentheses mean a negative amount. Thousands
    commas must all be there or none.
    """
    text = F.trim(amount)
    plain = F.when(text.rlike(rf"^-?{_NUMBER}\z"), F.regexp_replace(text, r"[$,]", "")).when(
        text.rlike(rf"^\({_NUMBER}\)\z"), F.concat(F.lit("-"), F.regexp_replace(text, r"[$,()]", ""))
    )
    return F.when(amount_value(amount).isNull(), F.coalesce(plain, amount)).otherwise(amount)


def _unit_form(code: Column) -> Column:
    return F.upper(F.regexp_replace(code, "[ -]", ""))


def repaired_values(lines: DataFrame, units: DataFrame) -> DataFrame:
    """``lines`` plus ``repaired``, a struct with the repaired value of each field in REPAIRED_FIELDS.

    A business unit that is no unit code becomes the only code that equals it without spaces,
    hyphens and case. The unit list is a small reference table.
    """
    codes = units.select("bu_code").where("bu_code is not null").distinct()
    forms = codes.groupBy(_unit_form(F.col("bu_code")).alias("_form")).agg(F.min("bu_code").alias("_code"), F.count(F.lit(1)).alias("_n"))
    exact = codes.select(F.col("bu_code").alias("_exact"))
    joined = lines.join(exact, lines["business_unit"] == F.col("_exact"), "left")
    joined = joined.join(forms.where("_n = 1"), _unit_form(lines["business_unit"]) == F.col("_form"), "left")
    unit = F.when(F.col("_exact").isNull(), F.coalesce("_code", "business_unit")).otherwise(F.col("business_unit"))
    values = [unit, repaired_number(F.col("je_number")), repaired_amount(F.col("functional_amount"))]
    repaired = F.struct(*[v.alias(c) for v, c in zip(values, REPAIRED_FIELDS, strict=True)])
    return joined.select(*[qcol(c) for c in lines.columns], repaired.alias("repaired"))


def _changed(column: str) -> Column:
    return ~F.col(column).eqNullSafe(F.col("repaired")[column])


def repaired_lines(checked: DataFrame) -> DataFrame:
    """The repaired lines with ``repairs``, the names of the changed columns in table order."""
    names = F.array(*[F.when(_changed(c), F.lit(c)) for c in REPAIRED_FIELDS])
    values = [F.col("repaired")[c].alias(c) if c in REPAIRED_FIELDS else qcol(c) for c in checked.columns if c != "repaired"]
    return checked.select(*values, F.array_compact(names).alias("repairs"))


def repair_record(checked: DataFrame) -> DataFrame:
    """One row per changed value: ``extract_id, row_num, column_name, old_value, new_value``."""
    changes = F.array(
        *[
            F.when(
                _changed(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col("repaired")[c].alias("new_value"))
            )
            for c in REPAIRED_FIELDS
        ]
    )
    return checked.select("extract_id", "row_num", F.inline(F.array_compact(changes)))
