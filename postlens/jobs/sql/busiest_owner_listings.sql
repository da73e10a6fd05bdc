-- The three listings of the catalog, for the busiest owner in New York.
WITH viewer AS (SELECT "user" AS name FROM datasets GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
shown AS (
    SELECT 'anonymous' AS "view", * FROM datasets WHERE published IS NOT NULL
    UNION ALL SELECT 'own', * FROM datasets WHERE "user" IN (FROM viewer)
    UNION ALL SELECT 'signed_in', * FROM datasets WHERE published IS NOT NULL OR "user" IN (FROM viewer)
)
SELECT "view", dataset_id, row_number() OVER (PARTITION BY "view" ORDER BY dataset_id DESC) AS position,
    text, "user", status,
    strftime(timezone('UTC', shown.created), '%Y-%m-%dT%H:%M:%SZ') AS created,
    strftime(timezone('UTC', shown.published), '%Y-%m-%dT%H:%M:%SZ') AS published,
    strftime(timezone('America/New_York', shown.created), '%Y-%m-%d %H:%M:%S') AS created_local
FROM shown
