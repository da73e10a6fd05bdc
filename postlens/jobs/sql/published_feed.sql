-- A feed entry for each published, finished dataset.
SELECT dataset_id, row_number() OVER (ORDER BY dataset_id DESC) AS position,
    'http://localhost/summary/' || date_path || '/' AS url, text AS title,
    "user" || ' created a collection for ' || text AS content,
    strftime(timezone('UTC', published), '%Y-%m-%dT%H:%M:%SZ') AS updated
FROM datasets
WHERE published IS NOT NULL AND status = 'FINISHED: RunFlow'
