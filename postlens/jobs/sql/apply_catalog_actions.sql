-- The datasets that remain after their owners' calls.
WITH calls AS (
    SELECT *,
        count(*) FILTER (action = 'unpublish')
            OVER (PARTITION BY dataset_id ORDER BY action_id DESC) > 0 AS undone
    FROM (SELECT DISTINCT * FROM catalog_actions WHERE action IN ('publish', 'unpublish', 'delete'))
    SEMI JOIN datasets USING (dataset_id, "user")
)
SELECT dataset_id, "user", text,
    timezone('UTC', coalesce(
        CASE WHEN count(*) FILTER (undone) = 0 THEN datasets.published END,
        arg_min(acted_at, action_id) FILTER (NOT undone)
    )) AS published,
    count(action_id) AS accepted_actions
FROM datasets LEFT JOIN calls USING (dataset_id, "user")
GROUP BY dataset_id, "user", text, datasets.published
HAVING count(*) FILTER (action = 'delete') = 0
