-- Update requests: not_found for NULL or absent names, else invalid without a description, else updated.
SELECT r.seq,
       CASE WHEN c.name IS NULL THEN 'not_found'
            WHEN r.description IS NULL THEN 'invalid'
            ELSE 'updated' END AS status
FROM catalog_requests AS r
LEFT JOIN account_catalog AS c ON r.name = c.name
WHERE r.action = 'update'
