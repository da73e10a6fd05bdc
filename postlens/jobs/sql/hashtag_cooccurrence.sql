-- The posts that carry each two tags together.
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id, tag) AS size
    FROM (SELECT DISTINCT dataset_id, id, lower(unnest(entities.hashtags).text) AS tag FROM posts)
)
SELECT dataset_id, a.tag AS hashtag_a, b.tag AS hashtag_b, count(*) AS posts,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM tagged a JOIN tagged b USING (dataset_id, id)
WHERE a.tag < b.tag
GROUP BY dataset_id, a.tag, b.tag, a.size, b.size
