-- Every use of a hashtag, mention or photo.
SELECT *
FROM (
    SELECT dataset_id, 'hashtag' AS kind, lower(unnest(entities.hashtags).text) AS entity,
        id AS post_id
    FROM posts
    UNION ALL
    SELECT dataset_id, 'mention', lower(unnest(entities.user_mentions).screen_name), id FROM posts
    UNION ALL
    SELECT dataset_id, 'photo', stem, id FROM ${photo_uses}
)
WHERE entity IS NOT NULL
