"""A plain-Python statement of the mixed-date rule, used to check the Spark expressions.

It follows the rule's wording directly (find each form's first token, first real date
wins) with Python's ``re`` and ``datetime``, independently of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import re

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
MON = r"(?<![a-z])(" + "|".join(sorted(set(FULL + MONTHS), key=len, reverse=True)) + r")(?![a-z])"
DAY = r"(\d{1,2})(?:st|nd|rd|th)?"


def _date(y, m, d):
    try:
        if y < 1:
            return None
        return dt.date(y, m, d)
    except ValueError:
        return None


def _mon(name):
    return MONTHS.index(name.lower()[:3]) + 1


def _century(yy):
    return 1900 + yy if yy >= 69 else 2000 + yy


def parse(text):
    if text is None:
        return None
    t = text
    forms = []
    m = re.search(r"(?<!\d)(\d{4})([-/.])(\d{1,2})\2(\d{1,2})(?!\d)", t)
    forms.append(lambda: m and _date(int(m[1]), int(m[3]), int(m[4])))
    m2 = re.search(r"(?<!\d)(\d{1,2})([-/.])(\d{1,2})\2(\d{4})(?!\d)", t)
    forms.append(lambda: m2 and (_date(int(m2[4]), int(m2[1]), int(m2[3])) or _date(int(m2[4]), int(m2[3]), int(m2[1]))))
    name_forms = [
        (r"(?i)(?<!\d)" + DAY + "-" + MON + r"-(\d{4})(?!\d)", "dmy"),
        (r"(?i)(?<!\d)" + DAY + " +" + MON + r" +(\d{4})(?!\d)", "dmy"),
        (r"(?i)" + MON + r"\.? +" + DAY + r", *(\d{4})(?!\d)", "mdy"),
    ]
    for pat, order in name_forms:
        mm = re.search(pat, t)
        forms.append(lambda mm=mm, order=order: mm and _named(mm, order, lambda y: int(y)))
    m4 = re.search(r"(?<!\d)(\d{4})(\d{2})(\d{2})(?!\d)", t)
    forms.append(lambda: m4 and _date(int(m4[1]), int(m4[2]), int(m4[3])))
    m5 = re.search(r"(?<!\d)(\d{1,2})([-/.])(\d{1,2})\2(\d{2})(?!\d)", t)
    forms.append(
        lambda: m5
        and (
            _date(_century(int(m5[4])), int(m5[1]), int(m5[3])) or _date(_century(int(m5[4])), int(m5[3]), int(m5[1]))
        )
    )
    for pat, order in name_forms:
        mm = re.search(pat.replace(r"(\d{4})(?!\d)", r"(\d{2})(?!\d)"), t)
        forms.append(lambda mm=mm, order=order: mm and _named(mm, order, lambda y: _century(int(y))))
    m6 = re.search(r"(?<!\d)(\d{4})-(\d{1,2})(?![-/.]?\d)", t)
    forms.append(lambda: m6 and _date(int(m6[1]), int(m6[2]), 1))
    m7 = re.search(r"(?<!\d[-/.])(?<!\d)(\d{1,2})/(\d{4})(?!\d)", t)
    forms.append(lambda: m7 and _date(int(m7[2]), int(m7[1]), 1))
    m8 = re.search(r"(?i)(?<!\d )(?<!\d(?:st|nd|rd|th) )" + MON + r"\.? +(\d{4})(?!\d)", t)
    forms.append(lambda: m8 and _date(int(m8[2]), _mon(m8[1]), 1))
    m9 = re.search(r"(?<!\d)(\d{4})(\d{2})(?!\d)", t)
    forms.append(lambda: m9 and _date(int(m9[1]), int(m9[2]), 1))
    for f in forms:
        d = f()
        if d:
            return d
    return None


def _named(mm, order, year):
    if order == "dmy":
        return _date(year(mm[3]), _mon(mm[2]), int(mm[1]))
    return _date(year(mm[3]), _mon(mm[1]), int(mm[2]))
