-- The 25 leading authors of each dataset by followers, and by follow ratio.
SELECT dataset_id, chart,
    row_number() OVER (PARTITION BY dataset_id, chart ORDER BY count DESC, "user")::INT AS rank,
    "user", count AS value
FROM (
    SELECT 'followers' AS chart, * FROM ${follower_counts}
    UNION ALL
    SELECT 'follow_ratio', * FROM ${follow_ratios}
)
WHERE count IS NOT NULL
QUALIFY rank <= 25
