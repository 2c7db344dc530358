-- with study_design = liver_design
-- with study_members = define_cohort_discovery
-- with study_case_list = no_case_list
SELECT split_dir, shard, count(DISTINCT subject_id) AS n_subjects,
    count(DISTINCT subject_id) FILTER (is_case = 1) AS n_cases, count(*) AS n_events, count(numeric_value) AS n_valued,
    min(subject_id) AS first_subject, max(subject_id) AS last_subject
FROM clean_events JOIN build_subject_info USING (subject_id)
GROUP BY ALL
