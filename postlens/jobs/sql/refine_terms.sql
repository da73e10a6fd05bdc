-- Each dataset's term, narrowed by each charted tag, mention and author.
WITH additions AS (
    SELECT dataset_id, '#' || hashtag AS addition FROM ${top_hashtags}
    UNION SELECT dataset_id, '@' || screen_name FROM ${top_mentions}
    UNION SELECT dataset_id, 'from:' || "user" FROM ${top_authors}
)
SELECT dataset_id, addition, if(contains(text, addition), text, text || ' ' || addition) AS new_term,
    NOT contains(text, addition) AS changed
FROM additions JOIN datasets USING (dataset_id)
