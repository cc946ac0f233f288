-- Landed CSV lines split into named text fields: one row per record and header position.
WITH parsed AS (
    SELECT extract_id, line_no,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN nullif(replace(substr(x, 2, length(x) - 2), '""', '"'), '')
                         ELSE nullif(x, '') END
           ) AS fields
    FROM extract_text
    WHERE line <> ''
), header_fields AS (
    SELECT extract_id, unnest(fields) AS name, generate_subscripts(fields, 1) AS position
    FROM parsed
    WHERE line_no = 0
), headers AS (
    SELECT extract_id, position,
           CASE WHEN name IS NULL THEN '_c' || CAST(position - 1 AS VARCHAR)
                WHEN count(*) OVER (PARTITION BY extract_id, lower(name)) > 1 THEN name || CAST(position - 1 AS VARCHAR)
                ELSE name END AS header
    FROM header_fields
)
SELECT r.extract_id, CAST(r.line_no AS INTEGER) AS line_no, CAST(h.position AS INTEGER) AS position, h.header,
       r.fields[h.position] AS value
FROM parsed AS r
JOIN headers AS h ON r.extract_id = h.extract_id
WHERE r.line_no > 0
