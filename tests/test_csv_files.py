"""Reading CSV journal files: all text, headers conformed, round trip exact."""

from __future__ import annotations

import os
import tempfile

from ledgerprep.schema import CANONICAL_NAMES, JOURNAL_FIELDS
from ledgerprep.sources.csv_files import read_journal_csv
from ledgerprep.sources.tables import journal_lines


def test_round_trip_with_delivered_labels(spark, odd_dir):
    lines = journal_lines(spark, odd_dir).select(*JOURNAL_FIELDS)
    labels = dict(zip(JOURNAL_FIELDS, CANONICAL_NAMES))
    # Made-up delivery: a few aliases and a typo instead of the canonical labels, plus an extra column.
    labels.update({"functional_amount": "Amout", "je_number": "je_no", "fiscal_year": "FY"})
    delivered = lines.select(*[lines[c].alias(labels[c]) for c in reversed(JOURNAL_FIELDS)], lines["source"].alias("debit"))
    folder = os.path.join(tempfile.mkdtemp(prefix="csvfile-"), "extract")
    (
        delivered.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    read = read_journal_csv(spark, folder, escape='"', multiLine="true")
    assert read.columns == list(JOURNAL_FIELDS)
    assert all(t == "string" for _, t in read.dtypes)
    expected = lines.na.replace("", None)
    assert read.exceptAll(expected).count() == 0 and expected.exceptAll(read).count() == 0
