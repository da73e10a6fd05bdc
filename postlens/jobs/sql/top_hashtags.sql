-- The 24 most used hashtags of each dataset.
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY count DESC, hashtag DESC)::INT AS rank,
    hashtag, count
FROM ${hashtag_counts}
QUALIFY rank <= 24
