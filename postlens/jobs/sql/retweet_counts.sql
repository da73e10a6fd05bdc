-- The first reported retweet count of each original.
SELECT dataset_id, coalesce(retweeted_status.id_str, id_str) AS tweet_id, retweet_count AS count,
    seq AS first_seq
FROM posts
WHERE retweet_count <> 0
QUALIFY row_number() OVER (PARTITION BY dataset_id, tweet_id ORDER BY seq) = 1
