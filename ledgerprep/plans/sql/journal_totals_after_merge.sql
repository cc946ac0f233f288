-- Exact per-journal totals over each file's latest delivery: amounts rounded half away from zero to cents, summed as decimals.
WITH ranked AS (
    SELECT extract_id,
           row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, extract_id DESC) AS rn
    FROM ledger_extracts
), lines AS (
    SELECT je_number, coalesce(CASE WHEN regexp_full_match(trim(functional_amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity') THEN TRY_CAST(trim(functional_amount, ' ') AS DOUBLE) END, 0.0) AS amount
    FROM journal_lines
    WHERE extract_id IN (SELECT extract_id FROM ranked WHERE rn = 1)
), money AS (
    SELECT je_number, TRY_CAST(ROUND(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS m
    FROM lines
)
SELECT je_number, CASE WHEN count(*) FILTER (WHERE m IS NULL) = 0 THEN TRY_CAST(sum(m) AS DECIMAL(18, 2)) END AS total_amount
FROM money
GROUP BY je_number
