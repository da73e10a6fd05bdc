-- Who retweets whom.
SELECT dataset_id, lower("user".screen_name) AS from_user,
    lower(retweeted_status."user".screen_name) AS to_user, count(DISTINCT id) AS retweets,
    count(DISTINCT retweeted_status.id_str) AS originals
FROM posts
WHERE from_user IS NOT NULL AND to_user IS NOT NULL AND retweeted_status.id_str IS NOT NULL
GROUP BY ALL
