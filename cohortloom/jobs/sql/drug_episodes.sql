WITH numbered AS (
    SELECT subject_id, drug, time, duration,
        sum((gap IS NULL OR gap > threshold + 1e-9)::INT)
            OVER (PARTITION BY subject_id, drug ORDER BY time)::INT AS episode
    FROM issue_gaps JOIN refill_gap_stats USING (subject_id, drug)
)
SELECT subject_id, drug, episode, min(time) AS start_date,
    max(time) + coalesce(first(duration ORDER BY time DESC, duration DESC NULLS LAST), 60) AS end_date,
        count(*) AS n_issues
FROM numbered GROUP BY ALL
