-- The components of each mention network, by spreading names until none gets smaller.
WITH RECURSIVE links AS MATERIALIZED ${mention_links},
arcs AS MATERIALIZED (
    SELECT dataset_id, unnest([source, target]) AS account, unnest([target, source]) AS other FROM links
),
labels(dataset_id, account, label) USING KEY (dataset_id, account) AS (
    SELECT DISTINCT dataset_id, account, account FROM arcs
    UNION ALL
    SELECT dataset_id, other, min(changed.label)
    FROM labels changed
    JOIN arcs USING (dataset_id, account)
    JOIN recurring.labels AS held(dataset_id, other, label) USING (dataset_id, other)
    WHERE changed.label < held.label
    GROUP BY dataset_id, other
)
SELECT dataset_id, account, label AS component_id,
    count(*) OVER (PARTITION BY dataset_id, label) AS component_size
FROM labels
