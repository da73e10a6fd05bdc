-- The search requests that are served, with the number of posts that each asks for.
SELECT DISTINCT request_id, submitted_at, "user", text,
    CASE WHEN regexp_full_match(count, ' *[+-]?[0-9]{1,18} *') THEN try_cast(count AS BIGINT) ELSE 1000
    END AS requested_count
FROM search_requests
WHERE "user" <> '' AND text <> ''
