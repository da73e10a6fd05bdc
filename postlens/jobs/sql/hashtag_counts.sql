-- Uses of each hashtag in each dataset.
SELECT dataset_id, hashtag, count(*) AS count FROM ${hashtag_edges} GROUP BY ALL
