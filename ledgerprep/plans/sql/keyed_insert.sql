-- Create requests in seq order: invalid, else conflict with the catalog or an earlier valid create, else created.
WITH creates AS (
    SELECT seq, name, description,
           name IS NOT NULL AND description IS NOT NULL AS valid
    FROM catalog_requests
    WHERE action = 'create'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name, valid ORDER BY seq) AS rn
    FROM creates
)
SELECT seq,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN EXISTS (SELECT 1 FROM account_catalog AS c WHERE c.name = ranked.name) THEN 'conflict'
            WHEN rn = 1 THEN 'created'
            ELSE 'conflict' END AS status
FROM ranked
