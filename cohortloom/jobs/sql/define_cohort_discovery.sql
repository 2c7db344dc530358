WITH found AS (
    SELECT * FROM available_patients
    WHERE subject_id IN (
        SELECT epatid FROM cancer_registry JOIN study_design ON site = study_site WHERE cancerdate >= '2011-01-01')
), drawn AS (
    SELECT p.subject_id
    FROM found c JOIN available_patients p USING (e_pracid, gender)
    WHERE abs(p.yob - c.yob) <= 3 AND p.subject_id NOT IN (SELECT epatid FROM cancer_registry)
    QUALIFY row_number() OVER (PARTITION BY c.subject_id
        ORDER BY md5('42:' || c.subject_id || ':' || p.subject_id)) <= 5
)
SELECT subject_id, 1 AS is_case, (SELECT study_site FROM study_design) AS site FROM found
UNION SELECT subject_id, 0, 'Control' FROM drawn
