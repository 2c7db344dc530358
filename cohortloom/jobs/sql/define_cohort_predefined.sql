SELECT subject_id, 1 AS is_case FROM select_predefined_cases
UNION SELECT control_id, 0 FROM match_controls
