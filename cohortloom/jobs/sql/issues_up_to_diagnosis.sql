SELECT issues.* FROM map_drug_issues issues JOIN build_subject_info USING (subject_id)
WHERE cancerdate IS NULL OR time <= cancerdate
