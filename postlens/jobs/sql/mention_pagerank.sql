-- PageRank in each mention network after 20 iterations.
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT dataset_id, source AS account, target,
        count / sum(count) OVER (PARTITION BY dataset_id, source) AS share
    FROM ${mention_links}
),
accounts AS MATERIALIZED (
    SELECT dataset_id, name AS account, NOT bool_or(sends) AS silent,
        count(*) OVER (PARTITION BY dataset_id) AS size
    FROM (SELECT dataset_id, unnest([account, target]) AS name, unnest([true, false]) AS sends FROM shares)
    GROUP BY dataset_id, name
),
scores AS (
    SELECT 0 AS iteration, dataset_id, account, silent, size, 1 / size AS score FROM accounts
    UNION ALL
    SELECT iteration + 1, dataset_id, account, silent, size,
        0.15 / size + 0.85 * (
            coalesce(received, 0) + sum(if(silent, score, 0)) OVER (PARTITION BY dataset_id) / size
        )
    FROM scores
    LEFT JOIN (
        SELECT dataset_id, target AS account, sum(score * share) AS received
        FROM scores JOIN shares USING (dataset_id, account)
        GROUP BY dataset_id, target
    ) USING (dataset_id, account)
    WHERE iteration < 20
)
SELECT dataset_id, account, score FROM scores WHERE iteration = 20
