-- The UTC hour of each well-formed `created_at`.
SELECT created_at,
    date_trunc('hour', timezone('UTC', try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y'))) AS hour
FROM (SELECT created_at FROM posts UNION SELECT created_at FROM archive_posts)
WHERE regexp_full_match(
    created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}'
)
