-- Every ranked panel of each published dataset.
WITH panels AS (
    SELECT dataset_id, 'hashtags' AS panel, rank, hashtag AS label, count::DOUBLE AS value
    FROM ${top_hashtags}
    UNION ALL SELECT dataset_id, 'mentions', rank, screen_name, count FROM ${top_mentions}
    UNION ALL SELECT * FROM ${top_links}
    UNION ALL SELECT * FROM ${top_authors}
    UNION ALL SELECT dataset_id, 'photos', rank, url, count FROM ${top_photos}
    UNION ALL SELECT dataset_id, 'retweets', rank, tweet_id, count FROM ${top_retweets} WHERE rank <= 12
)
SELECT panels.*, date_path, text AS term
FROM panels JOIN datasets USING (dataset_id)
WHERE published IS NOT NULL AND date_path <> ''
