-- Exact totals and line counts per business unit, fiscal year and journal number.
WITH lines AS (
    SELECT business_unit, fiscal_year, je_number, coalesce(CASE WHEN regexp_full_match(trim(functional_amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity') THEN TRY_CAST(trim(functional_amount, ' ') AS DOUBLE) END, 0.0) AS amount
    FROM journal_lines
), money AS (
    SELECT business_unit, fiscal_year, je_number, TRY_CAST(ROUND(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS m
    FROM lines
)
SELECT business_unit, fiscal_year, je_number, CASE WHEN count(*) FILTER (WHERE m IS NULL) = 0 THEN TRY_CAST(sum(m) AS DECIMAL(18, 2)) END AS total_amount,
       CAST(count(*) AS BIGINT) AS n_lines
FROM money
GROUP BY business_unit, fiscal_year, je_number
