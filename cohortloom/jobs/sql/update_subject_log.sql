SELECT subject_id, 'pancreas' AS study FROM define_cohort_predefined
UNION ALL SELECT subject_id, NULL FROM subject_log
