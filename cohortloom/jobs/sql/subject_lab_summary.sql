SELECT subject_id, term, count(*) AS n_values, arg_min(numeric_value, time)::DOUBLE AS first_value,
    arg_max(numeric_value, time)::DOUBLE AS last_value, max(time)::DATE AS last_date, avg(numeric_value) AS mean,
    CASE WHEN count(*) > 1 THEN regr_slope(numeric_value, (time::DATE - DATE '2000-01-01') / 365.25)
        END AS slope_per_year
FROM cleaned_timeline_events
WHERE kind = 'LAB' AND numeric_value IS NOT NULL
GROUP BY subject_id, term
