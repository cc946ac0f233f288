-- Header labels making up at least 1% of all delivered columns, with exact counts.
SELECT header, CAST(count(*) AS DOUBLE) AS est_count
FROM extract_columns
GROUP BY header
HAVING count(*) >= 0.01 * (SELECT count(*) FROM extract_columns)
