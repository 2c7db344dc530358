SELECT subject_id, count(*) AS n_rows, min(time) AS first_event, max(time) AS last_event,
    (max(time) - INTERVAL 6 YEAR)::DATE AS window_start, (max(time) - INTERVAL 1 YEAR)::DATE AS window_end
FROM standardize_observations
GROUP BY subject_id
