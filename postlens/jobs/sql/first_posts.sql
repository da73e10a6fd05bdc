-- The first 1000 lines of each dataset.
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY seq)::INT AS rank,
    seq, id_str, text
FROM posts
QUALIFY rank <= 1000
