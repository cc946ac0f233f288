-- Without a single code, NULL codes become CHECK_BU_MAPPING (a business_unit column exists).
SELECT extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, source, gl_account_number, gl_account_name, functional_amount, CASE WHEN (SELECT CASE WHEN count(DISTINCT functional_currency_code) = 1 THEN min(functional_currency_code) END FROM journal_lines) IS NULL AND functional_currency_code IS NULL THEN 'CHECK_BU_MAPPING' ELSE functional_currency_code END AS functional_currency_code, je_description, preparer_id, entry_date, je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
FROM journal_lines
