SELECT * FROM map_observation_codes JOIN subject_windows USING (subject_id)
WHERE time BETWEEN window_start AND window_end
