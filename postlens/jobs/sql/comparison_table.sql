SELECT base_id, hashtag, 'count_' || unnest(dataset_ids) AS column_name, position,
       unnest(counts) AS count
FROM ${compare_hashtags}
