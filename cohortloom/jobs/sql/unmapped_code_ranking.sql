WITH dropped AS (
    SELECT CASE WHEN NOT in_dictionary THEN 'not_in_dictionary' WHEN read_code IS NULL THEN 'no_read_code'
                ELSE 'excluded_prefix' END AS reason,
        medcodeid, count(*) AS n_observations, count(DISTINCT e_patid) AS n_subjects
    FROM coded_observations WHERE code IS NULL AND medcodeid IS NOT NULL GROUP BY ALL
)
SELECT reason, row_number() OVER (PARTITION BY reason ORDER BY n_observations DESC, medcodeid)::INT AS rank,
    medcodeid, n_observations, n_subjects
FROM dropped QUALIFY rank <= 100
