SELECT subject_id, e_pracid, gender, yob
FROM available_patients ANTI JOIN select_predefined_cases USING (subject_id)
WHERE subject_id NOT IN (SELECT epatid FROM cancer_registry)
