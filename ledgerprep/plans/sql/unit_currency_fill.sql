-- NULL codes take the unit's home currency, or CHECK_BU_MAPPING for an unknown unit.
SELECT j.extract_id, j.row_num, j.business_unit,
       coalesce(j.functional_currency_code, u.home_currency, 'CHECK_BU_MAPPING') AS functional_currency_code
FROM journal_lines AS j
LEFT JOIN business_units AS u ON j.business_unit = u.bu_code
