-- Reply threads, walked down from their roots.
WITH RECURSIVE first_lines AS MATERIALIZED (
    SELECT dataset_id, id, in_reply_to_status_id
    FROM posts
    QUALIFY row_number() OVER (PARTITION BY dataset_id, id ORDER BY seq) = 1
),
parents AS MATERIALIZED (
    SELECT child.dataset_id, child.id, parent.id AS parent_id
    FROM first_lines child
    LEFT JOIN first_lines parent
        ON parent.dataset_id = child.dataset_id
        AND parent.id = child.in_reply_to_status_id
        AND parent.id < child.id
),
threads AS (
    SELECT dataset_id, id AS post_id, id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT threads.dataset_id, id, root_id, depth + 1
    FROM threads JOIN parents ON parents.dataset_id = threads.dataset_id AND parent_id = post_id
)
SELECT *, count(*) OVER (PARTITION BY dataset_id, root_id) AS thread_size FROM threads
