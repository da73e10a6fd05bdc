-- The main fields of each accepted line.
SELECT dataset_id, line_no AS seq, try_cast(doc ->> '$.id' AS BIGINT) AS id, doc ->> '$.id_str' AS id_str,
    doc ->> '$.created_at' AS created_at, doc ->> '$.text' AS text,
    doc ->> '$.user.screen_name' AS screen_name,
    try_cast(doc ->> '$.user.followers_count' AS BIGINT) AS followers_count,
    doc ->> '$.retweeted_status.id_str' AS retweet_id,
    [json_extract_string(tag, '$.text') FOR tag IN try_cast(doc -> '$.entities.hashtags' AS JSON[])]
        AS hashtags
FROM ${line_verdicts}
WHERE accepted
