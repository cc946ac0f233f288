-- Get requests with their record; with no get requests, the whole catalog as found.
SELECT r.seq, r.name,
       CASE WHEN c.name IS NOT NULL THEN 'found' ELSE 'not_found' END AS status,
       c.description
FROM catalog_requests AS r
LEFT JOIN account_catalog AS c ON r.name = c.name
WHERE r.action = 'get'
UNION ALL
SELECT CAST(NULL AS BIGINT) AS seq, name, 'found' AS status, description
FROM account_catalog
WHERE NOT EXISTS (SELECT 1 FROM catalog_requests WHERE action = 'get')
