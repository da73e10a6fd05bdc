-- The catalog with a new row for each served request.
SELECT dataset_id, text, date_path, "user", status, timezone('UTC', created) AS created,
    timezone('UTC', published) AS published, requested_count, NULL::BIGINT AS request_id
FROM datasets
UNION ALL
SELECT (SELECT coalesce(max(dataset_id), 0) FROM datasets) + row_number() OVER (ORDER BY request_id),
    text, '', "user", NULL, timezone('UTC', submitted_at), NULL, requested_count, request_id
FROM ${served_requests}
