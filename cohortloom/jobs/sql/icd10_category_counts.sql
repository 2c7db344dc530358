WITH coded AS (
    SELECT e_patid, left(target, 3) AS category, year(time)::INT AS year,
        min(year(time)) OVER (PARTITION BY e_patid, left(target, 3)) AS first_year
    FROM typed_observations JOIN first_dictionary USING (medcodeid) JOIN icd10_targets USING (concept)
    WHERE meaningful AND time IS NOT NULL
)
SELECT category, year, count(*) AS n_events, count(DISTINCT e_patid) AS n_patients,
    count(DISTINCT e_patid) FILTER (year = first_year) AS n_new_patients
FROM coded GROUP BY ALL
