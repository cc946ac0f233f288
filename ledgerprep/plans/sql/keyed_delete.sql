-- Delete requests: the first request per existing key is deleted, every other one not_found.
WITH deletes AS (
    SELECT r.seq, r.name, c.name IS NOT NULL AS present
    FROM catalog_requests AS r
    LEFT JOIN account_catalog AS c ON r.name = c.name
    WHERE r.action = 'delete'
)
SELECT seq,
       CASE WHEN present AND seq = min(seq) OVER (PARTITION BY name) THEN 'deleted' ELSE 'not_found' END AS status
FROM deletes
