SELECT DISTINCT subject_id, is_case, term FROM timeline_events JOIN build_subject_info USING (subject_id)
WHERE kind = 'MEDICAL' AND code != 'MEDICAL//pancreas_cancer//'
