-- Mentions of each account in each dataset.
SELECT dataset_id, lower(to_user) AS screen_name, count(*) AS count
FROM ${mention_edges}
GROUP BY ALL
