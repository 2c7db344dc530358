SELECT e_patid AS subject_id, try_strptime(issuedate, '%d/%m/%Y')::DATE AS time, 'prodcodeid//' || prodcodeid AS code,
    CASE WHEN duration BETWEEN -36500 AND 36500 THEN duration::INT END AS duration
FROM drug_issues
WHERE regexp_full_match(issuedate, '\d\d?/\d\d?/\d{4}') AND issuedate NOT LIKE '%/0000' AND time IS NOT NULL
