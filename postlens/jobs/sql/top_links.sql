-- The 25 leading URLs and the 25 leading domains of each dataset.
SELECT dataset_id, chart,
    row_number() OVER (PARTITION BY dataset_id, chart ORDER BY count DESC, url NULLS LAST)::INT AS rank,
    url AS label, count
FROM (
    SELECT 'urls' AS chart, * FROM ${url_counts}
    UNION ALL
    SELECT 'domains', * FROM ${domain_counts}
)
QUALIFY rank <= 25
