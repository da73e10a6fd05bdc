-- Followers per account followed, on each author's last line that has both.
SELECT dataset_id, p."user".screen_name AS "user",
    p."user".followers_count / p."user".friends_count AS count
FROM posts p
WHERE p."user".screen_name IS NOT NULL
    AND p."user".followers_count IS NOT NULL
    AND p."user".friends_count > 0
QUALIFY row_number() OVER (PARTITION BY dataset_id, p."user".screen_name ORDER BY seq DESC) = 1
