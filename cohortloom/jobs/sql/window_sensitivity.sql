SELECT lookback_years, blackout_months, trial.is_case, count(subject_id) AS n_events,
    count(DISTINCT subject_id) AS n_subjects
FROM (SELECT *, unnest([0, 1]) AS is_case
      FROM (SELECT *, unnest([0, 3, 6, 12]) AS blackout_months
          FROM unnest([1, 2, 3, 5, 10]) years(lookback_years))) trial
LEFT JOIN (SELECT * FROM map_observation_codes JOIN subject_windows USING (subject_id)) e
    ON e.is_case = trial.is_case AND time BETWEEN window_end - to_months(12 * lookback_years + blackout_months)
        AND window_end - to_months(blackout_months)
GROUP BY ALL
