WITH steps AS (
    SELECT 'raw' AS step, subject_id FROM standardize_observations
    UNION ALL SELECT 'dated', subject_id FROM standardize_observations WHERE time IS NOT NULL
    UNION ALL SELECT 'windowed', e_patid FROM extract_events
    UNION ALL SELECT 'mapped', subject_id FROM windowed_mapped_events
    UNION ALL SELECT 'deduplicated', subject_id FROM map_and_shard_events
        WHERE code NOT IN ('MEDS_BIRTH', 'MEDICAL//pancreas_cancer//')
    UNION ALL SELECT 'cleaned', subject_id
        FROM clean_events WHERE code NOT IN ('MEDS_BIRTH', 'MEDICAL//pancreas_cancer//')
)
SELECT step, is_case, count(subject_id) AS n_events, count(DISTINCT subject_id) AS n_subjects
FROM (SELECT *, unnest([0, 1]) AS is_case
      FROM unnest(['raw', 'dated', 'windowed', 'mapped', 'deduplicated', 'cleaned']) names(step))
LEFT JOIN (SELECT * FROM steps JOIN build_subject_info USING (subject_id)) USING (step, is_case)
GROUP BY ALL
