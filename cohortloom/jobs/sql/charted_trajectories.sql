SELECT * FROM trajectory_audit SEMI JOIN multi_site_patients USING (subject_id)
