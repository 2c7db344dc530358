-- with episode_issues = issues_up_to_diagnosis
WITH combined AS (
    SELECT subject_id, time, code, numeric_value FROM map_observation_codes JOIN build_subject_info USING (subject_id)
    WHERE tier <= 2 AND time <= coalesce(cancerdate, time)
    UNION ALL SELECT subject_id, time, code, NULL FROM episode_events
    UNION ALL SELECT subject_id, make_date(yob, 1, 1), 'MEDS_BIRTH', NULL FROM build_subject_info
)
SELECT split_dir, shard, combined.* FROM combined JOIN subject_shards USING (subject_id)
