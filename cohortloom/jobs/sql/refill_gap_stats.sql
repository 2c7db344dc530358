SELECT subject_id, drug, count(*) AS n_issues, median(gap::DOUBLE) AS median_gap,
    coalesce(stddev_samp(gap), 0) AS std_gap,
    max(gap)::INT AS max_gap, median_gap + std_gap + 14 AS threshold
FROM issue_gaps
GROUP BY subject_id, drug
