SELECT * FROM first_patients ANTI JOIN subject_log USING (subject_id)
