SELECT *, rank() OVER (PARTITION BY subject_id ORDER BY code IS DISTINCT
FROM 'MEDS_BIRTH', time NULLS FIRST) AS position
FROM (
    SELECT e_patid AS subject_id, time, code, numeric_value, numunitid FROM extract_events
    UNION ALL SELECT subject_id, make_date(yob, 1, 1), 'MEDS_BIRTH', NULL, NULL FROM build_subject_info
)
