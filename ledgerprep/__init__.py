"""ledgerprep: clean and audit general-ledger journal tables with Spark.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``; queries in :mod:`ledgerprep.plans` read the stored tables of a data
folder and return lazy DataFrames; jobs write cleaned tables and findings; and
:mod:`ledgerprep.streaming` runs the same rules as Structured Streaming queries.
"""

__version__ = "0.1.0"
