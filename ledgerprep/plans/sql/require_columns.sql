-- Lines whose default required fields are all filled in.
SELECT extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, source, gl_account_number, gl_account_name, functional_amount, functional_currency_code, je_description, preparer_id, entry_date, je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
FROM journal_lines
WHERE NOT coalesce(trim(fiscal_year, ' ') = '', true) AND NOT coalesce(trim(business_unit, ' ') = '', true) AND NOT coalesce(trim(je_number, ' ') = '', true) AND NOT coalesce(trim(je_line_number, ' ') = '', true) AND NOT coalesce(trim(gl_account_number, ' ') = '', true)
