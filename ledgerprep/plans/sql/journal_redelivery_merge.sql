-- Lines of each file's latest delivery (latest received_at, ties to the larger extract id).
WITH ranked AS (
    SELECT extract_id,
           row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, extract_id DESC) AS rn
    FROM ledger_extracts
)
SELECT j.extract_id, j.row_num, j.received_at, j.fiscal_year, j.business_unit, j.je_number, j.period, j.effective_date, j.source, j.gl_account_number, j.gl_account_name, j.functional_amount, j.functional_currency_code, j.je_description, j.preparer_id, j.entry_date, j.je_line_number, j.je_line_description, j.user_defined_field_1, j.user_defined_field_2, j.user_defined_field_3
FROM journal_lines AS j
JOIN ranked AS w ON j.extract_id = w.extract_id AND w.rn = 1
