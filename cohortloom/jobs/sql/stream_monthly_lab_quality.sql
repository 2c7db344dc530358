SELECT term, date_trunc('month', time)::DATE AS month_start, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status != 'ok') AS n_rejected, avg(clean_value) AS mean, max(clean_value)::DOUBLE AS max
FROM convert_lab_units
WHERE time IS NOT NULL
GROUP BY ALL
