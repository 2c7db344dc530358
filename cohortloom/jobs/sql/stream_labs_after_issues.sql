SELECT DISTINCT subject_id, drug, issue.time AS issue_date, term, test.time AS test_date,
    (test.time - issue.time)::INT AS days_after
FROM (SELECT DISTINCT subject_id, drug, time FROM map_drug_issues) issue
JOIN (SELECT DISTINCT subject_id, term, time
    FROM map_observation_codes WHERE kind = 'LAB' AND numeric_value IS NOT NULL) test
    USING (subject_id)
WHERE test.time - issue.time BETWEEN 1 AND 28
