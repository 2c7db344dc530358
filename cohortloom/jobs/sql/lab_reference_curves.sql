WITH points AS (
    SELECT term, gender, year(time) - yob AS age, clean_value::DOUBLE AS v
    FROM convert_lab_units JOIN first_patients USING (subject_id)
    WHERE status = 'ok' AND gender IN (1, 2) AND age BETWEEN 18 AND 100
        AND subject_id NOT IN (SELECT epatid FROM cancer_registry)
), lines AS (
    SELECT term, gender, count(*) AS n, regr_intercept(v, age) AS a, regr_slope(v, age) AS b
    FROM points GROUP BY ALL HAVING n >= 30 AND count(DISTINCT age) > 1
)
SELECT term, gender, n, a + 50 * b AS expected_at_50, a + 80 * b AS expected_at_80,
    sqrt(sum((v - a - b * age) ** 2) / (n - 2)) AS residual_std
FROM lines JOIN points USING (term, gender)
GROUP BY term, gender, n, a, b
