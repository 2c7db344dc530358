SELECT subject_id, make_date(yob, 1, 1) AS time, 'MEDS_BIRTH' AS code FROM build_subject_info
UNION ALL
SELECT subject_id, cancerdate, 'MEDICAL//pancreas_cancer//' FROM build_subject_info WHERE cancerdate IS NOT NULL
