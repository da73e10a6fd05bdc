-- Every posted photo, with the file name and the stem of its URL.
WITH items AS (SELECT dataset_id, id, unnest(entities.media) AS item FROM posts),
paths AS (
    SELECT dataset_id, id, item.media_url AS url,
        regexp_replace(
            regexp_extract(url, '^[^?#]*'), '^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/]*)?', ''
        ) AS path
    FROM items
    WHERE item.type = 'photo' AND item.media_url IS NOT NULL
)
SELECT dataset_id, id, url, split_part(string_split(path, '/')[-1], ';', 1) AS file,
    split_part(file, '.', 1) AS stem
FROM paths
