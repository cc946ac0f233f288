-- Per UTC arrival day, journals touched that day whose exact total up to the end of the day is not zero or cannot be computed.
WITH lines AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, je_number, coalesce(CASE WHEN regexp_full_match(trim(functional_amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity') THEN TRY_CAST(trim(functional_amount, ' ') AS DOUBLE) END, 0.0) AS amount
    FROM journal_lines
), money AS (
    SELECT day, je_number, TRY_CAST(ROUND(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS m
    FROM lines
), daily AS (
    SELECT day, je_number, sum(m) AS day_sum, count(*) FILTER (WHERE m IS NULL) AS day_bad
    FROM money
    GROUP BY day, je_number
), running AS (
    SELECT day, je_number,
           sum(day_sum) OVER upto AS total,
           sum(day_bad) OVER upto AS bad
    FROM daily
    WINDOW upto AS (PARTITION BY je_number ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT day, je_number, total_amount
FROM (SELECT day, je_number, CASE WHEN bad = 0 THEN TRY_CAST(total AS DECIMAL(18, 2)) END AS total_amount FROM running) AS t
WHERE total_amount IS NULL OR total_amount <> 0
