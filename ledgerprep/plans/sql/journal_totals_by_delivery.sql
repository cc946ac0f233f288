-- Each journal after every delivery that brings or takes back one of its lines: lines that stand and their exact total.
WITH lines AS (
    SELECT extract_id, je_number, coalesce(CASE WHEN regexp_full_match(trim(functional_amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity') THEN TRY_CAST(trim(functional_amount, ' ') AS DOUBLE) END, 0.0) AS amount
    FROM journal_lines
), money AS (
    SELECT extract_id, je_number, TRY_CAST(ROUND(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS m
    FROM lines
), sums AS (
    SELECT extract_id AS source, je_number, count(*) AS n, coalesce(sum(m), 0) AS total, count(*) - count(m) AS bad
    FROM money
    GROUP BY ALL
), deliveries AS (
    SELECT extract_id, received_at, lag(extract_id) OVER (PARTITION BY file_name ORDER BY received_at, extract_id) AS replaced
    FROM ledger_extracts
), changes AS (
    SELECT extract_id, received_at, je_number, n, total, bad FROM deliveries JOIN sums ON source = extract_id
    UNION ALL
    SELECT extract_id, received_at, je_number, -n, -total, -bad FROM deliveries JOIN sums ON source = replaced
), touched AS (
    SELECT extract_id, received_at, je_number, sum(n) AS n, sum(total) AS total, sum(bad) AS bad
    FROM changes
    GROUP BY ALL
), running AS (
    SELECT extract_id, je_number, sum(n) OVER upto AS n, sum(total) OVER upto AS total, sum(bad) OVER upto AS bad
    FROM touched
    WINDOW upto AS (PARTITION BY je_number ORDER BY received_at, extract_id)
)
SELECT extract_id, je_number, CAST(n AS BIGINT) AS n_lines,
       CASE WHEN n = 0 THEN 0 WHEN bad = 0 THEN TRY_CAST(total AS DECIMAL(18, 2)) END AS total_amount
FROM running
