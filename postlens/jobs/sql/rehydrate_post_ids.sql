-- Each listed id with its post as it last arrived in the archive.
SELECT dataset_id, id_str, archive_id IS NOT NULL AS found, archive_id,
    "user".screen_name AS screen_name, text, retweet_count
FROM (SELECT DISTINCT dataset_id, id_str FROM posts) LEFT JOIN archive_posts USING (id_str)
QUALIFY row_number() OVER (PARTITION BY dataset_id, id_str ORDER BY archive_id DESC) = 1
