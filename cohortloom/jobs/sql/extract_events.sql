SELECT subject_id AS e_patid, time, numunitid, code, numeric_value
FROM standardize_observations JOIN subject_windows USING (subject_id)
WHERE time BETWEEN window_start AND window_end
