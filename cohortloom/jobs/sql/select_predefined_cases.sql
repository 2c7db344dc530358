SELECT subject_id, e_pracid,
    CASE WHEN listed.gender = 'male' THEN 1 ELSE 2 END AS gender,
    CASE WHEN ageatindex BETWEEN 0 AND 150 THEN try_cast(trunc(year(listed_date) - ageatindex) AS INT) END AS yob
FROM available_patients JOIN dated_case_list listed ON epatid = subject_id
WHERE pancreas = 1
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_no) = 1
