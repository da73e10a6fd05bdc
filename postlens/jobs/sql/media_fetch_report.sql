-- The outcomes of each dataset's downloads.
SELECT dataset_id, count(url) AS urls,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'unreachable') AS unreachable,
    count(*) FILTER (outcome = 'refused') AS refused,
    count(*) FILTER (outcome = 'fetched') AS fetched,
    count(DISTINCT file) FILTER (outcome = 'fetched') AS files,
    coalesce(sum(size), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT dataset_id FROM posts) LEFT JOIN ${download_log} USING (dataset_id)
GROUP BY dataset_id
