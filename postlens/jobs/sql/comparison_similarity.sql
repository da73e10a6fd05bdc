-- How alike the tags of each base and each of its picks are.
WITH cells AS (
    SELECT base_id, dataset_id AS other_id, base_count::DOUBLE AS x,
        counts[list_position(dataset_ids, dataset_id)]::DOUBLE AS y
    FROM ${comparison_members} LEFT JOIN ${compare_hashtags} USING (base_id)
    WHERE dataset_id <> base_id
)
SELECT base_id, other_id, count(*) FILTER (x > 0 AND y > 0) AS shared,
    count(*) FILTER (x > 0 AND y = 0) AS base_only, count(*) FILTER (x = 0 AND y > 0) AS other_only,
    sum(x * y) / nullif(sqrt(sum(x * x)) * sqrt(sum(y * y)), 0) AS cosine
FROM cells
GROUP BY base_id, other_id
