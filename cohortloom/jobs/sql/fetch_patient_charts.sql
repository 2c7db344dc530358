SELECT subject_id, source IS NOT NULL AS found, charts.* EXCLUDE (subject_id)
FROM multi_site_patients LEFT JOIN build_patient_charts charts USING (subject_id)
