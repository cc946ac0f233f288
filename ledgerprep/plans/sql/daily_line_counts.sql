-- Lines, extracts and empty lines per UTC arrival day.
SELECT CAST(date_trunc('day', received_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT extract_id) AS BIGINT) AS n_extracts,
       CAST(count(*) FILTER (WHERE coalesce(trim(fiscal_year, ' ') = '', true) AND coalesce(trim(business_unit, ' ') = '', true) AND coalesce(trim(je_number, ' ') = '', true) AND coalesce(trim(period, ' ') = '', true) AND coalesce(trim(effective_date, ' ') = '', true) AND coalesce(trim(source, ' ') = '', true) AND coalesce(trim(gl_account_number, ' ') = '', true) AND coalesce(trim(gl_account_name, ' ') = '', true) AND coalesce(trim(functional_amount, ' ') = '', true) AND coalesce(trim(functional_currency_code, ' ') = '', true) AND coalesce(trim(je_description, ' ') = '', true) AND coalesce(trim(preparer_id, ' ') = '', true) AND coalesce(trim(entry_date, ' ') = '', true) AND coalesce(trim(je_line_number, ' ') = '', true) AND coalesce(trim(je_line_description, ' ') = '', true) AND coalesce(trim(user_defined_field_1, ' ') = '', true) AND coalesce(trim(user_defined_field_2, ' ') = '', true) AND coalesce(trim(user_defined_field_3, ' ') = '', true)) AS BIGINT) AS n_empty
FROM journal_lines
GROUP BY 1
