WITH faults AS (
    SELECT count(DISTINCT (split_dir, shard)) > 1 AS several_shards,
        count(*) FILTER (code = 'MEDS_BIRTH') != 1 AS birth_count,
        count(DISTINCT (time, kind, term)) < count(*) AS same_day_repeat,
        is_case = 0 AND bool_or(code = 'MEDICAL//pancreas_cancer//') AS control_with_diagnosis,
        bool_or(code = 'MEDS_BIRTH' AND time IS NULL) AS undated_birth,
        min(time) < max(time) FILTER (code = 'MEDS_BIRTH') AS event_before_birth,
        is_case = 1 AND NOT bool_or(code = 'MEDICAL//pancreas_cancer//') AS case_without_diagnosis,
        bool_and(code IN ('MEDS_BIRTH', 'MEDICAL//pancreas_cancer//')) AS empty_timeline
    FROM build_subject_info JOIN cleaned_timeline_events USING (subject_id)
    GROUP BY subject_id, is_case
)
SELECT * FROM (SELECT count(nullif(COLUMNS(*), false)) FROM faults) UNPIVOT (n_subjects FOR check_name IN (COLUMNS(*)))
