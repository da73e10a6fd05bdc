-- The ten most posted photos of each dataset.
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY count DESC, url)::INT AS rank,
    url, file, count
FROM ${photo_counts}
QUALIFY rank <= 10
