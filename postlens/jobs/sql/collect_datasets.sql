-- The first matches of each search, found by trying every search on every post.
WITH searches AS (
    SELECT request_id, requested_count, regexp_extract_all(lower(text), '[^ \t\n\v\f\r]+') AS tokens
    FROM ${served_requests}
),
archive AS (
    SELECT archive_id, id_str, regexp_extract_all(lower(text), '[^ \t\n\v\f\r]+') AS words,
        [lower(x.text) FOR x IN entities.hashtags] AS tags,
        [lower(x.screen_name) FOR x IN entities.user_mentions] AS names,
        lower("user".screen_name) AS author
    FROM archive_posts
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY archive_id) - 1 AS seq,
    archive_id, id_str
FROM searches JOIN archive ON list_bool_and([
    coalesce(CASE
        WHEN starts_with(token, '#') THEN list_contains(tags, token[2:])
        WHEN starts_with(token, '@') THEN list_contains(names, token[2:])
        WHEN starts_with(token, 'from:') THEN author = token[6:]
        ELSE list_contains(words, token)
    END, false) FOR token IN tokens
])
QUALIFY seq < requested_count
