-- How many lines of each dataset get each verdict.
SELECT dataset_id, verdict, count(*) AS lines, min(line_no) AS first_line_no
FROM ${line_verdicts}
GROUP BY ALL
