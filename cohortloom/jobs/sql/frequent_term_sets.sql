WITH RECURSIVE total AS (
    SELECT count(DISTINCT subject_id) AS n FROM patient_conditions
), held AS (
    SELECT *, count(*) OVER (PARTITION BY term) / (SELECT n FROM total) AS share FROM patient_conditions
), subsets AS (
    SELECT subject_id, [term] AS terms, share AS expected FROM held
    UNION ALL
    SELECT subject_id, list_append(terms, term), expected * share
    FROM subsets JOIN held USING (subject_id) WHERE term > terms[-1] AND len(terms) < 4
)
SELECT terms, count(*) AS n_patients, count(*) / n / max(expected) AS lift
FROM subsets JOIN total ON len(terms) > 1
GROUP BY terms, n HAVING count(*) >= 10 AND count(*) * 100 >= n
