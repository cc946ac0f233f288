-- Distinct non-NULL currency codes, compared exactly.
SELECT DISTINCT functional_currency_code AS currency_code
FROM journal_lines
WHERE functional_currency_code IS NOT NULL
