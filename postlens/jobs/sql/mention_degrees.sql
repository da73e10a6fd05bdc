-- Each account's mentions and partners, outgoing and incoming.
WITH links AS ${mention_links},
outgoing AS (
    SELECT dataset_id, source AS account, sum(count) AS total, list(target) AS partners
    FROM links GROUP BY ALL
),
incoming AS (
    SELECT dataset_id, target AS account, sum(count) AS total, list(source) AS partners
    FROM links GROUP BY ALL
)
SELECT dataset_id, account,
    coalesce(outgoing.total, 0)::BIGINT AS sent, coalesce(incoming.total, 0)::BIGINT AS received,
    coalesce(len(outgoing.partners), 0) AS out_degree, coalesce(len(incoming.partners), 0) AS in_degree,
    coalesce(len(list_intersect(outgoing.partners, incoming.partners)), 0) AS mutual
FROM outgoing FULL JOIN incoming USING (dataset_id, account)
