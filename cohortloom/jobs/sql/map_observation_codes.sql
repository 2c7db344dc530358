SELECT e_patid AS subject_id, time, code, split_part(code, '//', 1) AS kind, term, tier, numeric_value, numunitid
FROM coded_observations
WHERE code IS NOT NULL
