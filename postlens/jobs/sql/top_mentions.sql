-- The 24 most mentioned accounts of each dataset.
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY count DESC, screen_name DESC)::INT AS rank,
    screen_name, count
FROM ${mention_counts}
QUALIFY rank <= 24
