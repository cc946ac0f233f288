-- Line numbers truncated toward zero and zero-padded to five characters (sign counted).
SELECT extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, source, gl_account_number, gl_account_name, functional_amount, functional_currency_code, je_description, preparer_id, entry_date, CASE WHEN regexp_full_match(trim(je_line_number, ' '), '[+-]?[0-9]+(\.[0-9]*)?') AND TRY_CAST(regexp_extract(trim(je_line_number, ' '), '^[+-]?[0-9]+') AS BIGINT) IS NOT NULL THEN printf('%05d', TRY_CAST(regexp_extract(trim(je_line_number, ' '), '^[+-]?[0-9]+') AS BIGINT)) END AS je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
FROM journal_lines
