-- With exactly one distinct non-NULL code in the table, every line gets it.
SELECT extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, source, gl_account_number, gl_account_name, functional_amount, coalesce((SELECT CASE WHEN count(DISTINCT functional_currency_code) = 1 THEN min(functional_currency_code) END FROM journal_lines), functional_currency_code) AS functional_currency_code, je_description, preparer_id, entry_date, je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
FROM journal_lines
