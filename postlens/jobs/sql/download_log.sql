-- What became of each photo URL of each dataset.
SELECT dataset_id, url, file, if(file = '', NULL, status) AS status,
    CASE
        WHEN file = '' THEN 'skipped'
        WHEN status IS NULL THEN 'unreachable'
        WHEN status >= 400 THEN 'refused'
        ELSE 'fetched'
    END AS outcome,
    CASE WHEN outcome = 'fetched' THEN md5(coalesce(content, ''::BLOB)) END AS md5,
    CASE WHEN outcome = 'fetched' THEN coalesce(octet_length(content), 0) END AS size
FROM ${photo_counts} LEFT JOIN (SELECT DISTINCT * FROM media_responses) USING (url)
