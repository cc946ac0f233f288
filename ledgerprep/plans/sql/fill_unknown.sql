-- NULL source and preparer become Unknown.
SELECT extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, coalesce(source, 'Unknown') AS source, gl_account_number, gl_account_name, functional_amount, functional_currency_code, je_description, coalesce(preparer_id, 'Unknown') AS preparer_id, entry_date, je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
FROM journal_lines
