-- Business units whose lines carry two or more distinct non-NULL currency codes.
SELECT business_unit,
       CAST(count(DISTINCT functional_currency_code) AS BIGINT) AS n_codes,
       list_sort(list(DISTINCT functional_currency_code)) AS codes,
       CAST(count(*) AS BIGINT) AS n_lines
FROM journal_lines
WHERE business_unit IS NOT NULL AND functional_currency_code IS NOT NULL
GROUP BY business_unit
HAVING count(DISTINCT functional_currency_code) >= 2
