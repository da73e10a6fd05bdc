-- Checksums that several stored files have.
SELECT md5, count(*) AS copies, count(DISTINCT dataset_id) AS datasets, count(DISTINCT file) AS names,
    min(file) AS first_file, min(size) AS size
FROM ${fetch_media}
WHERE stored
GROUP BY md5
HAVING copies > 1
