-- Lines identical in every column that occur more than once.
SELECT extract_id, row_num, CAST(count(*) AS BIGINT) AS n_copies
FROM journal_lines
GROUP BY extract_id, row_num, received_at, fiscal_year, business_unit, je_number, period, effective_date, source, gl_account_number, gl_account_name, functional_amount, functional_currency_code, je_description, preparer_id, entry_date, je_line_number, je_line_description, user_defined_field_1, user_defined_field_2, user_defined_field_3
HAVING count(*) > 1
