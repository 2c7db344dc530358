SELECT subject_id AS e_patid, time, code, numeric_value, numunitid
FROM standardize_observations JOIN build_subject_info USING (subject_id)
WHERE cancerdate IS NULL OR time <= cancerdate
