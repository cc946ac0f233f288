-- Entry date from ISO yyyy-M-d text only (optionally followed by a space or T and anything).
SELECT extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, source, gl_account_number, gl_account_name, functional_amount, functional_currency_code, je_description, preparer_id, CASE WHEN regexp_full_match(trim(entry_date, ' '), '((\d{4})-(\d{1,2})-(\d{1,2}))([ T].*)?') AND regexp_extract(trim(entry_date, ' '), '^(\d{4})', 1) <> '0000' THEN TRY_CAST(printf('%s-%02d-%02d', regexp_extract(trim(entry_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1), CAST(regexp_extract(trim(entry_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INTEGER), CAST(regexp_extract(trim(entry_date, ' '), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INTEGER)) AS DATE) END AS entry_date, je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
FROM journal_lines
