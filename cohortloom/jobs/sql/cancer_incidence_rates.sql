WITH followed AS (
    SELECT subject_id, unnest(generate_series(min(year(time)), max(year(time))))::INT AS year
    FROM standardize_observations WHERE year(time) BETWEEN 2000 AND 2022 GROUP BY subject_id
), at_risk AS (
    SELECT year, (floor((year - yob) / 10) * 10)::INT AS age_band,
        (SELECT year(min(cancerdate)) FROM cancer_registry WHERE epatid = subject_id AND site = 'pancreas') AS onset
    FROM followed JOIN first_patients USING (subject_id) WHERE yob IS NOT NULL
)
SELECT ['year_age', 'year', 'age', 'all'][grouping(year, age_band) + 1] AS level, year, age_band,
    count(*) AS person_years, count(*) FILTER (year = onset) AS n_cases, 100000 * n_cases / person_years AS rate
FROM at_risk WHERE onset IS NULL OR year <= onset
GROUP BY CUBE (year, age_band) HAVING count(*) > 0
