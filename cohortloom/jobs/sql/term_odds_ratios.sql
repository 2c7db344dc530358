WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY case_id) AS m
    FROM (SELECT case_id, control_id AS subject_id FROM match_controls UNION SELECT case_id, case_id
        FROM match_controls)
), sets AS (
    SELECT case_id, term, m, max(is_case) AS exposed_case, sum(1 - is_case) AS exposed_controls
    FROM members JOIN term_exposures USING (subject_id) GROUP BY ALL
), matched AS (
    SELECT term, sum(exposed_case * (m - 1 - exposed_controls) / m)
        / nullif(sum((1 - exposed_case) * exposed_controls / m), 0) AS matched_odds
    FROM sets GROUP BY term
), crude AS (
    SELECT term, count(*) FILTER (is_case = 1) AS a, count(*) FILTER (is_case = 0) AS b,
        (SELECT sum(is_case) FROM build_subject_info) - a AS c, (SELECT sum(1 - is_case)
            FROM build_subject_info) - b AS d
    FROM term_exposures GROUP BY term
)
SELECT term, a AS exposed_cases, b AS exposed_controls,
    (a + 0.5e0) * (d + 0.5e0) / ((b + 0.5e0) * (c + 0.5e0)) AS crude_odds, matched_odds
FROM crude LEFT JOIN matched USING (term)
