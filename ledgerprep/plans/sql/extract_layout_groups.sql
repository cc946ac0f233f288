-- Extracts grouped by their header labels in position order.
SELECT headers, CAST(count(*) AS BIGINT) AS n_extracts, list_sort(list(extract_id)) AS extract_ids
FROM (
    SELECT extract_id, list(header ORDER BY position) AS headers
    FROM extract_columns
    GROUP BY extract_id
) AS layouts
GROUP BY headers
