-- The successful downloads, and which of them are stored.
SELECT dataset_id, url, file, md5, size, url = max(url) OVER (PARTITION BY dataset_id, file) AS stored
FROM ${download_log}
WHERE outcome = 'fetched'
