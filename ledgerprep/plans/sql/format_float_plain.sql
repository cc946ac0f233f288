-- Amounts with two decimals and no separators, rounded half up on the shortest decimal text of the double.
SELECT extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, source, gl_account_number, gl_account_name, CASE WHEN v IS NULL THEN NULL WHEN isnan(v) THEN 'NaN' WHEN v = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN v = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN v < 0 AND r = 0 THEN '-' || CAST(r AS VARCHAR) ELSE CAST(r AS VARCHAR) END AS functional_amount, functional_currency_code, je_description, preparer_id, entry_date, je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
FROM (
    SELECT *, CAST(ROUND(TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS r
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(functional_amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity') THEN TRY_CAST(trim(functional_amount, ' ') AS DOUBLE) END AS v FROM journal_lines) AS a
) AS t
