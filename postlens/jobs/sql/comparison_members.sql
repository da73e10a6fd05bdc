-- The known members of each comparison with a known base.
SELECT base_id, dataset_id, date_path, text, 'count_' || dataset_id AS name
FROM (
    SELECT base_id, other_id AS dataset_id FROM comparisons
    UNION
    SELECT base_id, base_id FROM comparisons
) JOIN datasets USING (dataset_id)
WHERE base_id IN (SELECT dataset_id FROM datasets)
