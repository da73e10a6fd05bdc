-- The datasets that each one's owner may compare it with, found by trying every pair.
SELECT own.dataset_id, count(other.dataset_id) AS candidates,
    count(*) FILTER (other."user" = own."user") AS own_candidates,
    max(other.dataset_id) AS first_candidate_id
FROM datasets own
LEFT JOIN datasets other
    ON other.date_path <> own.date_path AND (other."user" = own."user" OR other.published IS NOT NULL)
WHERE own.date_path <> ''
GROUP BY own.dataset_id
