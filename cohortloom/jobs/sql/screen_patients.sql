SELECT subject_id, p.e_pracid, coalesce(listed.gender, p.gender) AS gender,
    if(listed.gender IS NULL, p.yob, listed.yob) AS yob,
    CASE WHEN subject_id IN (SELECT subject_id FROM subject_log) THEN 'used' WHEN listed.gender IS NOT NULL THEN 'case'
         WHEN subject_id IN (SELECT subject_id FROM control_pool) THEN 'pool' ELSE 'other_tumour' END AS role
FROM first_patients p LEFT JOIN select_predefined_cases listed USING (subject_id)
