WITH starts AS (
    SELECT subject_id, drug, min(time) AS start FROM map_drug_issues GROUP BY ALL
), results AS (
    SELECT subject_id, term, time, avg(clean_value) AS result FROM convert_lab_units WHERE status = 'ok' GROUP BY ALL
), around AS (
    SELECT subject_id, drug, term, arg_max(result, time) FILTER (start - time BETWEEN 0 AND 365) AS before,
        arg_min(result, time) FILTER (time - start BETWEEN 1 AND 365) AS after
    FROM starts JOIN results USING (subject_id) GROUP BY ALL
)
SELECT drug, term, count(*) AS n_subjects, avg(before) AS mean_before, avg(after) AS mean_after
FROM around WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL
