SELECT subject_id, time, kind, term, code, numeric_value, numunitid,
    count(*) OVER same_day AS n_rows, count(DISTINCT numeric_value) OVER same_day AS n_values
FROM map_observation_codes
WINDOW same_day AS (PARTITION BY subject_id, time, kind, term)
QUALIFY row_number() OVER (same_day ORDER BY numeric_value IS NULL, code, numeric_value, numunitid NULLS LAST) = 1
