-- Every tag of each comparison with its count in each member.
WITH members AS ${comparison_members},
uses AS ${hashtag_counts},
tags AS (SELECT DISTINCT base_id, hashtag FROM members JOIN uses USING (dataset_id)),
compared AS (
    SELECT base_id, hashtag, coalesce(max(count) FILTER (dataset_id = base_id), 0) AS base_count,
        list(dataset_id ORDER BY dataset_id) AS dataset_ids,
        list(coalesce(count, 0) ORDER BY dataset_id) AS counts
    FROM tags JOIN members USING (base_id) LEFT JOIN uses USING (dataset_id, hashtag)
    GROUP BY base_id, hashtag
)
SELECT base_id, hashtag,
    row_number() OVER (PARTITION BY base_id ORDER BY base_count DESC, hashtag) AS position,
    base_count, dataset_ids, counts
FROM compared
