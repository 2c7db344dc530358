SELECT subject_id, is_case, min(time) AS first_event, max(time) AS last_event,
    (CASE is_case WHEN 1 THEN cancerdate - INTERVAL 5 YEAR ELSE max(time) - INTERVAL 6 YEAR END)::DATE AS window_start,
    (CASE is_case WHEN 1 THEN cancerdate ELSE max(time) - INTERVAL 1 YEAR END)::DATE AS window_end
FROM build_subject_info LEFT JOIN standardize_observations USING (subject_id)
GROUP BY subject_id, is_case, cancerdate
