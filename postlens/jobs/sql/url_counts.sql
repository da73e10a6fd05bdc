-- Shares of each link in each dataset.
SELECT dataset_id, url, count(*) AS count
FROM (SELECT dataset_id, unnest(entities.urls).expanded_url AS url FROM posts)
GROUP BY ALL
