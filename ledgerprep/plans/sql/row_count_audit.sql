-- Rows in, kept (not empty), flagged empty, and passing the required-field check.
SELECT
    CAST(count(*) AS BIGINT) AS rows_in,
    CAST(count(*) FILTER (WHERE NOT (coalesce(trim(fiscal_year, ' ') = '', true) AND coalesce(trim(business_unit, ' ') = '', true) AND coalesce(trim(je_number, ' ') = '', true) AND coalesce(trim(period, ' ') = '', true) AND coalesce(trim(effective_date, ' ') = '', true) AND coalesce(trim(source, ' ') = '', true) AND coalesce(trim(gl_account_number, ' ') = '', true) AND coalesce(trim(gl_account_name, ' ') = '', true) AND coalesce(trim(functional_amount, ' ') = '', true) AND coalesce(trim(functional_currency_code, ' ') = '', true) AND coalesce(trim(je_description, ' ') = '', true) AND coalesce(trim(preparer_id, ' ') = '', true) AND coalesce(trim(entry_date, ' ') = '', true) AND coalesce(trim(je_line_number, ' ') = '', true) AND coalesce(trim(je_line_description, ' ') = '', true) AND coalesce(trim(user_defined_field_1, ' ') = '', true) AND coalesce(trim(user_defined_field_2, ' ') = '', true) AND coalesce(trim(user_defined_field_3, ' ') = '', true))) AS BIGINT) AS rows_kept,
    CAST(count(*) FILTER (WHERE coalesce(trim(fiscal_year, ' ') = '', true) AND coalesce(trim(business_unit, ' ') = '', true) AND coalesce(trim(je_number, ' ') = '', true) AND coalesce(trim(period, ' ') = '', true) AND coalesce(trim(effective_date, ' ') = '', true) AND coalesce(trim(source, ' ') = '', true) AND coalesce(trim(gl_account_number, ' ') = '', true) AND coalesce(trim(gl_account_name, ' ') = '', true) AND coalesce(trim(functional_amount, ' ') = '', true) AND coalesce(trim(functional_currency_code, ' ') = '', true) AND coalesce(trim(je_description, ' ') = '', true) AND coalesce(trim(preparer_id, ' ') = '', true) AND coalesce(trim(entry_date, ' ') = '', true) AND coalesce(trim(je_line_number, ' ') = '', true) AND coalesce(trim(je_line_description, ' ') = '', true) AND coalesce(trim(user_defined_field_1, ' ') = '', true) AND coalesce(trim(user_defined_field_2, ' ') = '', true) AND coalesce(trim(user_defined_field_3, ' ') = '', true)) AS BIGINT) AS rows_flagged,
    CAST(count(*) FILTER (WHERE NOT coalesce(trim(fiscal_year, ' ') = '', true) AND NOT coalesce(trim(business_unit, ' ') = '', true) AND NOT coalesce(trim(je_number, ' ') = '', true) AND NOT coalesce(trim(je_line_number, ' ') = '', true) AND NOT coalesce(trim(gl_account_number, ' ') = '', true)) AS BIGINT) AS rows_strict
FROM journal_lines
