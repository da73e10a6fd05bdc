-- The 100 most retweeted originals of each dataset.
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY count DESC, first_seq)::INT AS rank,
    tweet_id, count
FROM ${retweet_counts}
QUALIFY rank <= 100
