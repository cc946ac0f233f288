-- Lines with a NULL critical field, naming the NULL fields in order.
SELECT extract_id, row_num, concat_ws(',', CASE WHEN business_unit IS NULL THEN 'business_unit' END, CASE WHEN je_number IS NULL THEN 'je_number' END, CASE WHEN effective_date IS NULL THEN 'effective_date' END, CASE WHEN gl_account_number IS NULL THEN 'gl_account_number' END) AS missing_columns
FROM journal_lines
WHERE business_unit IS NULL OR je_number IS NULL OR effective_date IS NULL OR gl_account_number IS NULL
