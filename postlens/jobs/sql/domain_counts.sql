-- Links to each domain in each dataset.
SELECT dataset_id, lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2)) AS url,
    sum(count)::BIGINT AS count
FROM ${url_counts}
GROUP BY 1, 2
