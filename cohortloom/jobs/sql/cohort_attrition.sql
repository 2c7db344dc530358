SELECT 'patients' AS step, count(*) AS n FROM first_patients
UNION ALL SELECT 'available', count(*) FROM available_patients
UNION ALL SELECT 'cases', count(*) FROM select_predefined_cases
UNION ALL SELECT 'pool', count(*) FROM control_pool
UNION ALL SELECT 'matched_cases', count(DISTINCT case_id) FROM match_controls
UNION ALL SELECT 'fully_matched_cases', count(*) FROM match_controls WHERE draw_rank = 5
UNION ALL SELECT 'controls', count(DISTINCT control_id) FROM match_controls
UNION ALL SELECT 'cohort', count(*) FROM define_cohort_predefined
UNION ALL SELECT 'logged', count(*) FROM update_subject_log
