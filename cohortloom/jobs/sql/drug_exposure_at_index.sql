SELECT drug, is_case, count(DISTINCT subject_id) AS n_ever,
    count(DISTINCT subject_id) FILTER (end_date >= window_end) AS n_current,
    count(*) FILTER (episode = 1 AND window_end - start_date <= 365) AS n_new
FROM drug_episodes JOIN subject_windows USING (subject_id)
WHERE start_date <= window_end
GROUP BY ALL
