-- Who mentioned whom, once per mention.
SELECT *
FROM (
    SELECT dataset_id, "user".screen_name AS from_user,
        unnest(entities.user_mentions).screen_name AS to_user
    FROM posts
)
WHERE to_user IS NOT NULL
