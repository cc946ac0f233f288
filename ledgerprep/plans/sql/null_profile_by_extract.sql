-- Per extract and journal field, NULL counts above zero, with the extract's row count.
SELECT * FROM (
    SELECT extract_id, 'fiscal_year' AS column_name, CAST(count(*) FILTER (WHERE fiscal_year IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'business_unit' AS column_name, CAST(count(*) FILTER (WHERE business_unit IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'je_number' AS column_name, CAST(count(*) FILTER (WHERE je_number IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'period' AS column_name, CAST(count(*) FILTER (WHERE period IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'effective_date' AS column_name, CAST(count(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'source' AS column_name, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'gl_account_number' AS column_name, CAST(count(*) FILTER (WHERE gl_account_number IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'gl_account_name' AS column_name, CAST(count(*) FILTER (WHERE gl_account_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'functional_amount' AS column_name, CAST(count(*) FILTER (WHERE functional_amount IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'functional_currency_code' AS column_name, CAST(count(*) FILTER (WHERE functional_currency_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'je_description' AS column_name, CAST(count(*) FILTER (WHERE je_description IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'preparer_id' AS column_name, CAST(count(*) FILTER (WHERE preparer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'entry_date' AS column_name, CAST(count(*) FILTER (WHERE entry_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'je_line_number' AS column_name, CAST(count(*) FILTER (WHERE je_line_number IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'je_line_description' AS column_name, CAST(count(*) FILTER (WHERE je_line_description IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'user_defined_field_1' AS column_name, CAST(count(*) FILTER (WHERE user_defined_field_1 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'user_defined_field_2' AS column_name, CAST(count(*) FILTER (WHERE user_defined_field_2 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'user_defined_field_3' AS column_name, CAST(count(*) FILTER (WHERE user_defined_field_3 IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS n_rows FROM journal_lines GROUP BY extract_id
) AS t
WHERE null_count > 0
