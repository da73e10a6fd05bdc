-- Who used which hashtag, once per use.
SELECT dataset_id, "user", lower(tag) AS hashtag
FROM (SELECT dataset_id, "user".screen_name AS "user", unnest(entities.hashtags).text AS tag FROM posts)
WHERE tag IS NOT NULL
