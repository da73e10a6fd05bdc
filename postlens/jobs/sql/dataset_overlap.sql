-- The posts that each two datasets have in common.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS size
    FROM (SELECT DISTINCT dataset_id, id FROM posts)
)
SELECT a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, count(*) AS shared, a.size AS posts_a,
    b.size AS posts_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM held a JOIN held b ON a.id = b.id AND a.dataset_id < b.dataset_id
GROUP BY a.dataset_id, b.dataset_id, a.size, b.size
