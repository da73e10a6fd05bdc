-- Each dataset's folder and status after all job reports.
WITH tenures AS (
    SELECT *, lead(since) OVER (PARTITION BY dataset_id ORDER BY since NULLS FIRST) AS until
    FROM (
        SELECT dataset_id, date_path, NULL::BIGINT AS since FROM datasets
        UNION
        SELECT job_id, date_path, update_id FROM job_updates WHERE job_id IS NOT NULL AND date_path <> ''
    )
),
last_reports AS (
    SELECT dataset_id, status, update_id
    FROM tenures JOIN job_updates USING (date_path)
    WHERE date_path <> '' AND status <> ''
        AND coalesce(update_id >= since, true) AND coalesce(update_id < until, true)
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY update_id DESC) = 1
)
SELECT dataset_id, tenures.date_path, coalesce(last_reports.status, datasets.status) AS status,
    update_id AS status_update_id
FROM datasets JOIN tenures USING (dataset_id) LEFT JOIN last_reports USING (dataset_id)
WHERE until IS NULL
