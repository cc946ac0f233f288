"""Journal data model: canonical field names, table columns and the header vocabulary.

A journal line has 18 journal fields. Extracts call them by their canonical display names
(``Fiscal Year``, ``Business Unit`` ...); the stored journal table uses snake_case columns in
the same order. Every journal field is nullable text until an operator changes its type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 canonical journal field names, in canonical order.
CANONICAL_NAMES: tuple[str, ...] = (
    "Fiscal Year",
    "Business Unit",
    "Journal Entry Number",
    "Period",
    "Effective Date",
    "Source",
    "GL Account Number",
    "GL Account Name",
    "Functional Amount",
    "Functional Currency Code",
    "JE Description",
    "Preparer ID",
    "Entry Date",
    "JE Line Number",
    "JE Line Description",
    "User Defined Field 1",
    "User Defined Field 2",
    "User Defined Field 3",
)

# Known aliases of each canonical name, in the order they are tried when matching labels.
ALIASES: dict[str, tuple[str, ...]] = {
    "Fiscal Year": ("FY", "fiscal_year", "fiscal yr", "year", "fy"),
    "Business Unit": ("BU", "business_unit", "dept", "department", "bu"),
    "Journal Entry Number": ("JE_Number", "journal_no", "je_no", "entry_number", "journal_entry_no"),
    "Period": ("period", "accounting_period", "acct_period", "pd"),
    "Effective Date": ("eff_date", "effective_dt", "date", "transaction_date"),
    "Source": ("source", "src", "journal_source", "je_source"),
    "GL Account Number": ("account_no", "gl_account", "account_number", "acct_no", "gl_acct"),
    "GL Account Name": ("account_name", "gl_account_name", "acct_name", "gl_acct_name"),
    "Functional Amount": ("amount", "func_amount", "functional_amt", "amt", "value"),
    "Functional Currency Code": ("currency", "curr_code", "func_currency", "currency_code"),
    "JE Description": ("description", "je_desc", "journal_description", "desc"),
    "Preparer ID": ("preparer", "prepared_by", "user_id", "prep_id"),
    "Entry Date": ("entry_dt", "created_date", "input_date", "entry_date"),
    "JE Line Number": ("line_no", "je_line_no", "line_number", "seq_no"),
    "JE Line Description": ("line_desc", "line_description", "je_line_desc", "detail_desc"),
    "User Defined Field 1": ("udf1", "custom1", "field1", "user_field1"),
    "User Defined Field 2": ("udf2", "custom2", "field2", "user_field2"),
    "User Defined Field 3": ("udf3", "custom3", "field3", "user_field3"),
}

# Stored journal columns for the 18 fields, in the same order as CANONICAL_NAMES.
JOURNAL_FIELDS: tuple[str, ...] = (
    "fiscal_year",
    "business_unit",
    "je_number",
    "period",
    "effective_date",
    "source",
    "gl_account_number",
    "gl_account_name",
    "functional_amount",
    "functional_currency_code",
    "je_description",
    "preparer_id",
    "entry_date",
    "je_line_number",
    "je_line_description",
    "user_defined_field_1",
    "user_defined_field_2",
    "user_defined_field_3",
)

FIELD_FOR_NAME: dict[str, str] = dict(zip(CANONICAL_NAMES, JOURNAL_FIELDS))

# Columns that identify where a line came from; they are never journal content.
LINEAGE_COLUMNS: tuple[str, ...] = ("extract_id", "row_num", "received_at")

JOURNAL_COLUMNS: tuple[str, ...] = LINEAGE_COLUMNS + JOURNAL_FIELDS

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in JOURNAL_FIELDS]
)

# Fields whose NULLs are reported as critical gaps, in reporting order.
CRITICAL_FIELDS: tuple[str, ...] = ("business_unit", "je_number", "effective_date", "gl_account_number")

# Fields a line must have filled in to pass the strict required-field check.
REQUIRED_FIELDS: tuple[str, ...] = (
    "fiscal_year",
    "business_unit",
    "je_number",
    "je_line_number",
    "gl_account_number",
)

# Placeholder values written by the missing-value rules.
UNKNOWN = "Unknown"
CHECK_BU_MAPPING = "CHECK_BU_MAPPING"

# Default threshold for fuzzy label matching.
MATCH_THRESHOLD = 0.7


def vocabulary() -> list[tuple[int, str, str]]:
    """The matching vocabulary as ``(priority, canonical_name, candidate)``.

    Priority follows canonical order; within one name its aliases come first, in listed
    order, and then the name itself. Lower priority wins ties.
    """
    rows: list[tuple[int, str, str]] = []
    for name in CANONICAL_NAMES:
        for candidate in ALIASES[name] + (name,):
            rows.append((len(rows), name, candidate))
    return rows
