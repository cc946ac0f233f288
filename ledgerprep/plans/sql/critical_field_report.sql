-- NULL counts of the critical fields that have any (the table has a fiscal_year column).
SELECT * FROM (
    SELECT 'business_unit' AS column_name, 'null' AS issue, CAST(count(*) FILTER (WHERE business_unit IS NULL) AS BIGINT) AS n_rows FROM journal_lines
    UNION ALL
    SELECT 'je_number' AS column_name, 'null' AS issue, CAST(count(*) FILTER (WHERE je_number IS NULL) AS BIGINT) AS n_rows FROM journal_lines
    UNION ALL
    SELECT 'effective_date' AS column_name, 'null' AS issue, CAST(count(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS n_rows FROM journal_lines
    UNION ALL
    SELECT 'gl_account_number' AS column_name, 'null' AS issue, CAST(count(*) FILTER (WHERE gl_account_number IS NULL) AS BIGINT) AS n_rows FROM journal_lines
) AS t
WHERE n_rows > 0
