-- The verdict on each raw line, found by walking its JSON tree.
WITH documents AS (
    SELECT dataset_id, line_no, regexp_full_match(line, '[ \t\n\v\f\r]*') AS blank,
        CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM post_lines
),
nodes AS (
    SELECT dataset_id, line_no, node.type,
        regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS field
    FROM documents, json_tree(doc) AS node
    WHERE node.type <> 'NULL'
),
mistyped AS (
    SELECT DISTINCT dataset_id, line_no, true AS has_wrong_type
    FROM nodes
    WHERE CASE
        WHEN field SIMILAR TO 'id|(favorite|retweet)_count|in_reply_to_(status|user)_id'
            OR field SIMILAR TO 'user\.(followers|friends|favourites|listed|statuses)_count'
            THEN type NOT IN ('BIGINT', 'UBIGINT')
        WHEN field = 'coordinates.coordinates[]' THEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN field SIMILAR TO 'possibly_sensitive|user\.(default_profile_image|verified)' THEN type <> 'BOOLEAN'
        WHEN field SIMILAR TO 'entities\.(hashtags|user_mentions|urls|media)|user\.entities\.url\.urls'
            OR field = 'coordinates.coordinates'
            THEN type <> 'ARRAY'
        WHEN field SIMILAR TO '(entities\.(hashtags|user_mentions|urls|media)|user\.entities\.url\.urls)\[\]'
            OR field SIMILAR TO 'coordinates|place|retweeted_status(\.user)?|entities|user(\.entities(\.url)?)?'
            THEN type <> 'OBJECT'
    END
)
SELECT dataset_id, line_no, doc,
    CASE
        WHEN blank THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (doc ->> '$.id') IS NULL OR (doc ->> '$.id_str') IS NULL THEN 'not_a_post'
        WHEN has_wrong_type THEN 'wrong_type'
        WHEN (doc ->> '$.user.screen_name') IS NULL THEN 'no_author'
        WHEN (doc ->> '$.entities.hashtags') IS NULL
            OR (doc ->> '$.entities.user_mentions') IS NULL
            OR (doc ->> '$.entities.urls') IS NULL THEN 'no_entities'
        WHEN list_count(doc ->> '$.entities.urls[*].expanded_url')
            < json_array_length(doc, '$.entities.urls') THEN 'null_url'
        ELSE 'ok'
    END AS verdict,
    verdict IN ('no_author', 'no_entities', 'null_url', 'ok') AS accepted
FROM documents LEFT JOIN mistyped USING (dataset_id, line_no)
