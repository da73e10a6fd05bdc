-- The manifest line of each successful download.
SELECT dataset_id, url, md5 || ' media/' || file AS line FROM ${fetch_media}
