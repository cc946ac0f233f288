-- Per extract, NULL counts of the critical fields that have any.
SELECT * FROM (
    SELECT extract_id, 'business_unit' AS column_name, CAST(count(*) FILTER (WHERE business_unit IS NULL) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'je_number' AS column_name, CAST(count(*) FILTER (WHERE je_number IS NULL) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'effective_date' AS column_name, CAST(count(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'gl_account_number' AS column_name, CAST(count(*) FILTER (WHERE gl_account_number IS NULL) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
) AS t
WHERE n_rows > 0
