SELECT term, is_case, floor((window_end - time::DATE) / 90)::INT AS period, count(*) AS n_values,
    count(DISTINCT subject_id) AS n_subjects, avg(numeric_value) AS mean, median(numeric_value::DOUBLE) AS median
FROM cleaned_timeline_events JOIN subject_windows USING (subject_id)
WHERE kind = 'LAB' AND numeric_value IS NOT NULL
GROUP BY ALL
