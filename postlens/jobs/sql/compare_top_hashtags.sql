-- The first 25 tags of each comparison, with a row for each member.
SELECT base_id, position::INT AS rank, dataset_id, hashtag, name, text,
    counts[list_position(dataset_ids, dataset_id)] AS value
FROM ${compare_hashtags} JOIN ${comparison_members} USING (base_id)
WHERE position <= 25
