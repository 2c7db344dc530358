WITH onsets AS (
    SELECT subject_id, is_case, term, min(time) AS onset
    FROM windowed_mapped_events WHERE kind = 'MEDICAL' AND tier <= 3 GROUP BY ALL
)
SELECT a.term AS first_term, b.term AS second_term, c.term AS third_term,
    count(*) FILTER (a.is_case = 1) AS n_cases, count(*) FILTER (a.is_case = 0) AS n_controls
FROM onsets a JOIN onsets b USING (subject_id) JOIN onsets c USING (subject_id)
WHERE a.onset < b.onset AND b.onset < c.onset
GROUP BY 1, 2, 3 HAVING n_cases >= 1 AND n_cases * 100 >= (SELECT sum(is_case) FROM build_subject_info)
