-- The report on each newly registered and collected dataset.
WITH lines AS (
    SELECT request_id, archive_posts.* FROM ${collect_datasets} JOIN archive_posts USING (archive_id)
),
items AS (
    SELECT request_id, 'line' AS kind, '' AS item FROM lines
    UNION ALL SELECT request_id, 'author', "user".screen_name FROM lines
    UNION ALL SELECT request_id, 'tag', lower(unnest(entities.hashtags).text) FROM lines
    UNION ALL SELECT request_id, 'name', lower(unnest(entities.user_mentions).screen_name) FROM lines
    UNION ALL
    SELECT request_id, 'photo', unnest([x.media_url FOR x IN entities.media IF x.type = 'photo']) FROM lines
),
counts AS (SELECT request_id, kind, item, count(*) AS uses FROM items WHERE item IS NOT NULL GROUP BY ALL)
SELECT dataset_id, request_id, text AS term,
    coalesce(max(uses) FILTER (kind = 'line'), 0) AS num_tweets,
    count(*) FILTER (kind = 'author') AS authors,
    count(*) FILTER (kind = 'tag') AS hashtags,
    count(*) FILTER (kind = 'photo') AS photos,
    last(item ORDER BY uses, item) FILTER (kind = 'tag') AS top_hashtag,
    last(item ORDER BY uses, item) FILTER (kind = 'name') AS top_mention,
    'FINISHED: RunFlow' AS status
FROM ${register_searches} LEFT JOIN counts USING (request_id)
WHERE request_id IS NOT NULL
GROUP BY dataset_id, request_id, text
