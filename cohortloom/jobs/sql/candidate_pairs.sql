SELECT c.subject_id AS case_id, p.subject_id AS control_id, p.yob - c.yob AS yob_gap,
    md5('42:' || c.subject_id || ':' || p.subject_id) AS lot
FROM select_predefined_cases c JOIN control_pool p USING (e_pracid, gender)
WHERE abs(p.yob - c.yob) <= 3
