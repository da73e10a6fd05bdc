-- The photo URLs that gave no file.
SELECT dataset_id, url, status, outcome AS reason FROM ${download_log} WHERE outcome <> 'fetched'
