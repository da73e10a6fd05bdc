-- The summary of each dataset, at the default run time.
SELECT dataset_id AS id, date_path AS path, '2024-04-02T00:00:00Z' AS date,
    (SELECT count(*) FROM posts WHERE posts.dataset_id = datasets.dataset_id) AS num_tweets,
    text AS term
FROM datasets
