-- Distinct cleaned account names per GL account number, sorted.
SELECT gl_account_number, CAST(count(DISTINCT cleaned) AS BIGINT) AS n_names,
       coalesce(list_sort(list(DISTINCT cleaned) FILTER (WHERE cleaned IS NOT NULL)), []) AS names
FROM (SELECT gl_account_number, regexp_replace(regexp_replace(regexp_replace(lower(gl_account_name), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[^\p{L}\p{N}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS cleaned FROM journal_lines WHERE gl_account_number IS NOT NULL) AS t
GROUP BY gl_account_number
