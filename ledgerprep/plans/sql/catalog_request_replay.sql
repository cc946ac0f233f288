-- Every catalog request applied in ascending seq, each seeing all earlier ones: its status and the key's description after it.
WITH reqs AS (
    SELECT seq, action, name, description FROM catalog_requests
), named AS (
    SELECT r.seq, r.action, r.name, r.description,
           c.name IS NOT NULL AS init_exists, c.description AS init_desc,
           CASE WHEN r.action = 'delete' THEN false
                WHEN r.action = 'create' AND r.description IS NOT NULL THEN true END AS settles
    FROM reqs AS r
    LEFT JOIN account_catalog AS c ON r.name = c.name
    WHERE r.name IS NOT NULL
), prior AS (
    SELECT *,
           coalesce(last_value(settles IGNORE NULLS) OVER (
               PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), init_exists) AS exists_before
    FROM named
), judged AS (
    SELECT *,
           CASE action
               WHEN 'get' THEN CASE WHEN exists_before THEN 'found' ELSE 'not_found' END
               WHEN 'create' THEN CASE WHEN description IS NULL THEN 'invalid' WHEN exists_before THEN 'conflict' ELSE 'created' END
               WHEN 'update' THEN CASE WHEN NOT exists_before THEN 'not_found' WHEN description IS NULL THEN 'invalid' ELSE 'updated' END
               WHEN 'delete' THEN CASE WHEN exists_before THEN 'deleted' ELSE 'not_found' END
               ELSE 'invalid' END AS status,
           coalesce(settles, exists_before) AS present_after
    FROM prior
), described AS (
    SELECT *,
           last_value(CASE WHEN status IN ('created', 'updated') THEN description END IGNORE NULLS) OVER (
               PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_desc
    FROM judged
), replayed AS (
    SELECT seq, action, name, status,
           CASE WHEN present_after THEN coalesce(last_desc, init_desc) END AS description_after,
           present_after
    FROM described
    UNION ALL
    SELECT seq, action, name, CASE WHEN action = 'create' THEN 'invalid' ELSE 'not_found' END, NULL, false
    FROM reqs
    WHERE name IS NULL
)
SELECT seq, action, name, status, description_after FROM replayed
