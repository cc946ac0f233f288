-- Lines whose normalised currency differs from their unit's home currency, per unit and code.
WITH homes AS (
    SELECT regexp_replace(upper(trim(bu_code)), '[^A-Z0-9]', '', 'g') AS unit, any_value(home_currency) AS home_currency
    FROM business_units
    GROUP BY 1
), coded AS (
    SELECT business_unit,
           regexp_replace(upper(trim(business_unit)), '[^A-Z0-9]', '', 'g') AS unit,
           nullif(upper(trim(functional_currency_code)), '') AS currency_code
    FROM journal_lines
)
SELECT c.business_unit, h.home_currency, c.currency_code, CAST(count(*) AS BIGINT) AS n_lines
FROM coded AS c
JOIN homes AS h ON c.unit = h.unit
WHERE c.currency_code IS NOT NULL AND c.currency_code <> upper(h.home_currency)
GROUP BY c.business_unit, h.home_currency, c.currency_code
