-- Lines whose amount text is present but spells no number.
SELECT extract_id, row_num, je_number, functional_amount
FROM journal_lines
WHERE NOT coalesce(trim(functional_amount, ' ') = '', true)
  AND NOT regexp_full_match(trim(functional_amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')
