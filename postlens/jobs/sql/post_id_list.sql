-- Each dataset's post ids in line order.
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY seq) - 1 AS position, id_str
FROM posts
