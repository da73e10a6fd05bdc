-- Lines, posts, retweets and authors of each dataset per hour.
SELECT dataset_id, hour, count(*) AS lines, count(DISTINCT id) AS posts,
    count(DISTINCT id) FILTER (retweeted_status.id_str IS NOT NULL) AS retweets,
    count(DISTINCT lower("user".screen_name)) AS authors
FROM posts LEFT JOIN ${post_hours} USING (created_at)
GROUP BY dataset_id, hour
