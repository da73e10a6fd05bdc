-- Mentions between different accounts, counted.
SELECT dataset_id, lower(from_user) AS source, lower(to_user) AS target, count(*) AS count
FROM ${mention_edges}
WHERE source <> target
GROUP BY ALL
