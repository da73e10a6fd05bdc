-- Postings of each photo URL in each dataset.
SELECT dataset_id, url, file, count(*) AS count FROM ${photo_uses} GROUP BY ALL
