WITH combined AS (
    SELECT subject_id, time, kind, term, code, numeric_value, numunitid
    FROM windowed_mapped_events ANTI JOIN lifestyle_terms USING (term)
    UNION ALL (
        SELECT subject_id, time, kind, term, code, NULL, numunitid
        FROM windowed_mapped_events SEMI JOIN lifestyle_terms USING (term)
        QUALIFY row_number() OVER (PARTITION BY subject_id, term ORDER BY time, code, numunitid NULLS LAST) = 1)
    UNION ALL
    SELECT subject_id, make_date(yob, 1, 1), 'MEDS_BIRTH', 'MEDS_BIRTH', 'MEDS_BIRTH', NULL, NULL
    FROM build_subject_info
    UNION ALL
    SELECT subject_id, cancerdate, 'MEDICAL', study_site || '_cancer', 'MEDICAL//' || study_site || '_cancer//',
        NULL, NULL
    FROM build_subject_info JOIN study_design ON cancerdate IS NOT NULL
)
SELECT split_dir, shard, subject_id, time::TIMESTAMP AS time, code, numeric_value::FLOAT AS numeric_value,
    NULL::VARCHAR AS text_value, numunitid, kind, term
FROM combined e JOIN subject_shards USING (subject_id)
QUALIFY row_number() OVER (PARTITION BY subject_id, e.time, kind, term
    ORDER BY e.numeric_value IS NULL, code, e.numeric_value, numunitid NULLS LAST) = 1
