"""Reading dates written in mixed formats, as native Spark expressions.

Journal extracts write dates in many ways, often with words around them. ``parse_mixed_date``
finds a date-shaped token and tries these forms in order; the first that yields a real
calendar date wins:

1. four-digit year, month, day separated by ``-``, ``/`` or ``.``; a time or offset after
   it is ignored;
2. ``M/d/yyyy``, then ``d/M/yyyy``, with ``/``, ``-`` or ``.``;
3. month names, three-letter or full, any case, the day with an optional ``st``/``nd``/
   ``rd``/``th``: ``d-MMM-yyyy``, ``d MMM yyyy``, ``MMM d, yyyy``;
4. eight digits ``yyyyMMdd``;
5. forms 2 and 3 with a two-digit year: 69-99 are 19xx, 00-68 are 20xx;
6. a month alone, taken as its first day: ``yyyy-M``, ``M/yyyy``, ``MMM yyyy`` and six
   digits ``yyyyMM``.

Numbers are whole digit runs, so ``20240315`` is never read as ``2024-03-01`` plus junk.
Anything else gives NULL, never an error, whatever the session's ANSI setting.

Each form is one small pipeline in the JVM: a pattern finds the token, ``regexp_replace``
rewrites the text as ``year-month-day``, and a cast checks that the date exists. ``coalesce`` stops at the first form that gives a date. Text without a separator or a
month name is tried only against the forms that need neither, so a month such as ``202403``
or a plain word does not run through every pattern.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, three-letter or full. The lookahead captures the three-letter stem.
_MONTH = (
    r"(?=(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))"
    r"(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)(?![a-z])"
)
_WORD_START = r"(?<![a-z])"
_DAY = r"(\d{1,2})(?:st|nd|rd|th)?"
_YEAR4 = r"((?!0000)\d{4})"
_BEFORE = r"(?<!\d)"
_AFTER = r"(?!\d)"
_YEAR2 = r"(\d{2})"

_MONTH_NAME = "(?i)jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"


class Form(NamedTuple):
    """One way to write a date: its pattern, its rewrites as year-month-day in the order to
    try them, and what any text in this form must contain (see ``_PRESENT``)."""

    pattern: str
    rewrites: tuple[str, ...]
    needs: str = "separator"


def _numeric_form(year: str) -> Form:
    return Form(_BEFORE + r"(\d{1,2})([-/.])(\d{1,2})\2" + year + _AFTER, ("$4-$1-$3", "$4-$3-$1"))


def _name_forms(year: str) -> list[Form]:
    return [
        # d-MMM-yyyy
        Form("(?i)" + _BEFORE + _DAY + "-" + _MONTH + "-" + year + _AFTER, ("$3-$2-$1",), needs="month name"),
        # d MMM yyyy
        Form(
            "(?i)" + _BEFORE + _DAY + " +" + _WORD_START + _MONTH + " +" + year + _AFTER,
            ("$3-$2-$1",),
            needs="month name",
        ),
        # MMM d, yyyy
        Form(
            "(?i)" + _WORD_START + _MONTH + r"\.? +" + _DAY + ", *" + year + _AFTER,
            ("$3-$1-$2",),
            needs="month name",
        ),
    ]


FORMS: list[Form] = (
    # 1. yyyy-M-d, the same separator twice; anything after the day is ignored.
    [Form(_BEFORE + _YEAR4 + r"([-/.])(\d{1,2})\2(\d{1,2})" + _AFTER, ("$1-$3-$4",))]
    # 2. M/d/yyyy, then d/M/yyyy.
    + [_numeric_form(_YEAR4)]
    # 3. Month names with a four-digit year.
    + _name_forms(_YEAR4)
    # 4. yyyyMMdd.
    + [Form(_BEFORE + _YEAR4 + r"(\d{2})(\d{2})" + _AFTER, ("$1-$2-$3",), needs="digits")]
    # 5. Forms 2 and 3 with a two-digit year.
    + [_numeric_form(_YEAR2)]
    + _name_forms(_YEAR2)
    # 6. A month alone is its first day. A separator and digit after yyyy-M, or a digit and
    #    separator before M/yyyy or a day before MMM yyyy, mark a full date that failed; such
    #    text must not degrade to its month.
    + [
        Form(_BEFORE + _YEAR4 + r"-(\d{1,2})(?![-/.]?\d)", ("$1-$2-1",)),
        Form(r"(?<!\d[-/.])" + _BEFORE + r"(\d{1,2})/" + _YEAR4 + _AFTER, ("$2-$1-1",)),
        Form(
            "(?i)" + _WORD_START + r"(?<!\d {1,20})(?<!\d(?:st|nd|rd|th) {1,20})" + _MONTH + r"\.? +" + _YEAR4 + _AFTER,
            ("$2-$1-1",),
            needs="month name",
        ),
        Form(_BEFORE + _YEAR4 + r"(\d{2})" + _AFTER, ("$1-$2-1",), needs="digits"),
    ]
)


_PRESENT = {
    "separator": lambda text: text.contains("-") | text.contains("/") | text.contains("."),
    "month name": lambda text: text.rlike(_MONTH_NAME),
    "digits": lambda text: text.isNotNull(),
}


def _month_number(written: Column) -> Column:
    """``year-month-day`` text with the month's three-letter stem as a number."""
    stem = F.lower(F.split_part(written, F.lit("-"), F.lit(2)))
    month = F.ceil(F.instr(F.lit(_MONTHS), stem) / 3).cast("string")
    return F.concat_ws("-", F.substring_index(written, "-", 1), month, F.substring_index(written, "-", -1))


def _readings(text: Column, form: Form) -> list[Column]:
    """The date that each of the form's rewrites gives, NULL where there is no such day."""
    dates = []
    for rewrite in form.rewrites:
        written = F.regexp_replace(text, "(?s)^.*?" + form.pattern + ".*$", rewrite)
        if form.needs == "month name":
            written = _month_number(written)
        if _YEAR4 not in form.pattern:
            written = F.concat(F.when(written < "69", "20").otherwise("19"), written)
        dates.append(written.try_cast("date"))
    return dates


def _date(text: Column, form: Form) -> Column:
    dates = _readings(text, form)
    return F.when(text.rlike(form.pattern), dates[0] if len(dates) == 1 else F.coalesce(*dates))


def _first_date(text: Column, read: Callable[[Column, Form], Column] = _date) -> Column:
    groups = [(needs, list(forms)) for needs, forms in groupby(FORMS, key=lambda form: form.needs)]
    return F.coalesce(*[F.when(_PRESENT[needs](text), F.coalesce(*[read(text, f) for f in forms])) for needs, forms in groups])


def parse_mixed_date(c: Column) -> Column:
    """Date from mixed-format text, or NULL. A date column passes through unchanged.

    The forms stand in a lambda because together they would generate a method too large for
    the JVM to compile, which then runs two to four times slower.
    """
    return F.get(F.transform(F.array(c.cast("string")), lambda text: _first_date(text)), F.lit(0))


def _both_orders(text: Column, form: Form) -> Column:
    dates = _readings(text, form)
    if len(dates) == 1:
        dates = [F.when(text.rlike(form.pattern), dates[0]), F.lit(None).cast("date"), F.lit(None).cast("date")]
    else:
        dates = [F.lit(None).cast("date"), *[F.when(text.rlike(form.pattern), d) for d in dates]]
    read = F.struct(*[d.alias(n) for d, n in zip(dates, ("date", "month_first", "day_first"), strict=True)])
    return F.when(F.coalesce(*dates).isNotNull(), read)


def mixed_date_orders(c: Column) -> Column:
    """What :func:`parse_mixed_date` reads, with both orders of day and month where it reads a
    number date that ends in the year: ``struct(date, month_first, day_first)``.

    Either ``date`` is set or at least one of the two orders; one that gives no real day is
    NULL. Text without a date gives NULL.
    """
    return F.get(F.transform(F.array(c.cast("string")), lambda text: _first_date(text, _both_orders)), F.lit(0))


_ISO_DATE = r"^((?!0000)\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$"


def iso_date(c: Column) -> Column:
    """Date from ISO text only: ``yyyy-M-d`` after trimming spaces, optionally followed by a
    space or ``T`` and anything. Other text, impossible dates and NULL give NULL."""
    text = F.trim(c.cast("string"))
    canonical = F.regexp_replace(text, r"(?s)" + _ISO_DATE, "$1-$2-$3")
    return F.when(text.rlike(r"(?s)" + _ISO_DATE), canonical.try_cast("date"))
