SELECT subject_id, split, time, code, numeric_value, numunitid
FROM windowed_mapped_events JOIN build_subject_info USING (subject_id, is_case)
WHERE is_case = 1
