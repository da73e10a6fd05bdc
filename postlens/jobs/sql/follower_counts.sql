-- Followers on each author's last line.
SELECT dataset_id, p."user".screen_name AS "user", p."user".followers_count AS count
FROM posts p
WHERE p."user".screen_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_id, p."user".screen_name ORDER BY seq DESC) = 1
