SELECT subject_id, drug, time, count(*) AS n_issues, max(duration) AS duration, nullif(max(gap), 0)::INT AS gap
FROM issue_gaps
GROUP BY subject_id, drug, time
