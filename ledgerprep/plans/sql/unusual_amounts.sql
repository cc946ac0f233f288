-- Lines whose amount is further from the exact median of their account and currency than 100 times the median distance.
WITH latest AS (
    SELECT extract_id
    FROM ledger_extracts
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, extract_id DESC) = 1
), lines AS (
    SELECT DISTINCT extract_id, row_num, nullif(trim(gl_account_number, ' '), '') AS gl_account_number,
           upper(nullif(trim(functional_currency_code, ' '), '')) AS functional_currency_code,
           CASE WHEN regexp_full_match(trim(functional_amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity') THEN TRY_CAST(trim(functional_amount, ' ') AS DOUBLE) END AS value
    FROM journal_lines SEMI JOIN latest USING (extract_id)
), money AS (
    SELECT * EXCLUDE (value), TRY_CAST(ROUND(TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS amount
    FROM lines
), sorted AS (
    SELECT gl_account_number, functional_currency_code, list_sort(list(amount)) AS a
    FROM money
    WHERE amount IS NOT NULL
    GROUP BY ALL
), medians AS (
    SELECT * EXCLUDE (a), CAST((a[(len(a) + 1) // 2]::DECIMAL(38, 4) + a[len(a) // 2 + 1]) * 0.5 AS DECIMAL(19, 3)) AS median_amount, a
    FROM sorted
), distances AS (
    SELECT * EXCLUDE (a), list_sort(list_transform(a, lambda x: abs(x::DECIMAL(38, 4) - median_amount))) AS d
    FROM medians
), spreads AS (
    SELECT * EXCLUDE (d), CAST((d[(len(d) + 1) // 2] + d[len(d) // 2 + 1]) * 0.5 AS DECIMAL(21, 4)) AS spread
    FROM distances
)
SELECT extract_id, row_num, m.gl_account_number, m.functional_currency_code, amount, median_amount, spread
FROM money AS m JOIN spreads AS s
  ON m.gl_account_number IS NOT DISTINCT FROM s.gl_account_number AND m.functional_currency_code IS NOT DISTINCT FROM s.functional_currency_code
WHERE abs(amount - median_amount) > 100 * spread
