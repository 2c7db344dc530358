WITH results AS (
    SELECT e_pracid, term, clean_value::DOUBLE AS v FROM convert_lab_units JOIN first_patients USING (subject_id)
    WHERE status = 'ok' AND e_pracid IS NOT NULL
), own AS (
    SELECT e_pracid, term, count(*) AS n, avg(v) AS mean FROM results GROUP BY ALL HAVING n >= 30
)
SELECT own.*, avg(v) AS other_mean, stddev_samp(v) AS other_std,
    (other_std > 0 AND abs(mean - other_mean) > other_std) IS TRUE AS shifted
FROM own LEFT JOIN results ON results.term = own.term AND results.e_pracid != own.e_pracid
GROUP BY own.e_pracid, own.term, n, mean
