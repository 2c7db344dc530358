SELECT w.*, count(time) AS n_kept, min(time) AS first_kept, max(time) AS last_kept,
    (max(time) - min(time))::INT AS span_days, (max(time) - min(time)) / 365.25 AS span_years
FROM subject_windows w LEFT JOIN extract_events ON e_patid = subject_id
GROUP BY ALL
