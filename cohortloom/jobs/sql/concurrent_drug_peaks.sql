WITH loads AS (
    SELECT subject_id, day::DATE AS day, count(DISTINCT drug) AS n_drugs
    FROM (SELECT *, unnest(range(start_date, end_date, INTERVAL 1 DAY)) AS day FROM drug_episodes)
    GROUP BY ALL
)
SELECT subject_id, max(n_drugs)::INT AS peak_drugs, first(day ORDER BY n_drugs DESC, day) AS peak_date,
    count(*) AS days_any, count(*) FILTER (n_drugs >= 5) AS days_five_plus
FROM loads GROUP BY subject_id
