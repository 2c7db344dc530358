-- Each turn carries the members so far, and a row without a subject that keeps the recursion going.
WITH RECURSIVE turns(turn, site) AS (
    VALUES (0, 'pancreas'), (1, 'liver'), (2, 'lung'), (3, 'colorectal'), (4, 'stomach')
), members(turn, subject_id, study, is_case) AS (
    SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::INT
    UNION ALL (
        WITH free AS (
            SELECT * FROM available_patients JOIN turns ON turn = (SELECT max(turn) FROM members)
            WHERE subject_id NOT IN (SELECT subject_id FROM members WHERE subject_id IS NOT NULL)
        ), found AS (
            SELECT * FROM free SEMI JOIN cancer_registry r
                ON epatid = subject_id AND r.site = free.site AND cancerdate >= '2011-01-01'
        )
        SELECT turn + 1, subject_id, study, is_case FROM members WHERE turn < 5
        UNION SELECT turn + 1, subject_id, site, 1 FROM found
        UNION (
            SELECT p.turn + 1, p.subject_id, p.site, 0
            FROM found c JOIN free p USING (e_pracid, gender)
            WHERE abs(p.yob - c.yob) <= 3 AND p.subject_id NOT IN (SELECT epatid FROM cancer_registry)
            QUALIFY row_number() OVER (
                PARTITION BY c.subject_id ORDER BY md5('42:' || c.subject_id || ':' || p.subject_id)) <= 5)
    )
)
SELECT subject_id, study, is_case FROM members WHERE turn = 5 AND subject_id IS NOT NULL
