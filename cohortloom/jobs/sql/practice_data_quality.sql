SELECT e_pracid, count(*) AS n_rows, count(*) FILTER (time IS NULL) AS n_undated,
    count(*) FILTER (year(time) < yob) AS n_before_birth, count(*) FILTER (time > enterdate) AS n_future,
    count(*) FILTER (enterdate - time > 30) AS n_late,
    count(*) FILTER (numeric_value IS NOT NULL AND numunitid IS NULL) AS n_unitless,
    count(*) FILTER (code IS NULL) AS n_unmapped,
    count(*) - count(DISTINCT (e_patid, obsdate, medcodeid, value, numunitid)) AS n_repeats
FROM coded_observations LEFT JOIN first_patients ON subject_id = e_patid
GROUP BY e_pracid
