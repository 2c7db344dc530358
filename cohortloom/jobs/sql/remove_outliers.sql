SELECT subject_id, time, code, numeric_value, numunitid
FROM map_observation_codes JOIN measurement_outlier_bounds ON identifier = replace(term, '/', '')
WHERE kind = 'MEASUREMENT' AND numeric_value >= 0 AND abs(numeric_value - median) <= (3 + 1e-12) * std
