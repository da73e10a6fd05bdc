WITH reports AS (
    SELECT DISTINCT update_id, date_path, epoch_us(received_at) AS micros,
           split_part(status, ': ', 1) AS event, split_part(status, ': ', 2) AS step
    FROM job_updates
    WHERE date_path <> '' AND regexp_full_match(status, '(STARTED|FINISHED|FAILED): [A-Za-z]+')
), attempts AS (
    SELECT step, lead(event, 1, 'STARTED') OVER own AS ending,
           if(ending = 'FINISHED', greatest(lead(micros) OVER own - micros, 0) / 1e6, NULL) AS took
    FROM reports
    WINDOW own AS (PARTITION BY date_path, step ORDER BY update_id)
    QUALIFY event = 'STARTED'
)
SELECT step, count(*) AS attempts, count(took) AS finished,
       count(*) FILTER (ending = 'FAILED') AS failed,
       count(*) FILTER (ending = 'STARTED') AS unended,
       sum(took) AS total_seconds, median(took) AS median_seconds, max(took) AS max_seconds
FROM attempts
GROUP BY step
