-- What lies under each leading hashtag of each dataset.
WITH tagged AS (
    SELECT *
    FROM (SELECT DISTINCT dataset_id, seq, lower(unnest(entities.hashtags).text) AS hashtag FROM posts)
    SEMI JOIN ${top_hashtags} USING (dataset_id, hashtag)
    JOIN posts USING (dataset_id, seq)
),
items AS (
    SELECT dataset_id, hashtag, 'tag' AS kind, lower(unnest(entities.hashtags).text) AS item FROM tagged
    UNION ALL
    SELECT dataset_id, hashtag, 'name', lower(unnest(entities.user_mentions).screen_name) FROM tagged
),
leaders AS (
    SELECT dataset_id, hashtag, kind, item
    FROM items
    WHERE item IS NOT NULL AND (kind = 'name' OR item <> hashtag)
    GROUP BY dataset_id, hashtag, kind, item
    QUALIFY row_number() OVER (PARTITION BY dataset_id, hashtag, kind ORDER BY count(*) DESC, item DESC) = 1
)
SELECT dataset_id, hashtag, count(DISTINCT seq) AS lines, count(DISTINCT id) AS posts,
    count(DISTINCT lower("user".screen_name)) AS authors,
    min(item) FILTER (kind = 'tag') AS next_hashtag, min(item) FILTER (kind = 'name') AS top_mention
FROM tagged LEFT JOIN leaders USING (dataset_id, hashtag)
GROUP BY dataset_id, hashtag
