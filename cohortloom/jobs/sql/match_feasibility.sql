SELECT c.subject_id AS case_id,
    count(*) FILTER (abs(p.yob - c.yob) <= 0) AS within_0,
    count(*) FILTER (abs(p.yob - c.yob) <= 1) AS within_1,
    count(*) FILTER (abs(p.yob - c.yob) <= 3) AS within_3,
    count(*) FILTER (abs(p.yob - c.yob) <= 5) AS within_5,
    count(*) FILTER (abs(p.yob - c.yob) <= 10) AS within_10
FROM select_predefined_cases c LEFT JOIN control_pool p USING (e_pracid, gender)
GROUP BY c.subject_id
