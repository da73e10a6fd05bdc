-- What reading the saved JSON Lines must give back.
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY seq) - 1 AS position, id, text,
    "user".screen_name AS screen_name, [tag.text FOR tag IN entities.hashtags] AS hashtags
FROM posts
