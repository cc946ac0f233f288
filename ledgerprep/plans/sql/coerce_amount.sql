-- Amount text as a double; text spelling no number becomes 0.0.
SELECT extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, source, gl_account_number, gl_account_name, coalesce(CASE WHEN regexp_full_match(trim(functional_amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity') THEN TRY_CAST(trim(functional_amount, ' ') AS DOUBLE) END, 0.0) AS functional_amount, functional_currency_code, je_description, preparer_id, entry_date, je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
FROM journal_lines
