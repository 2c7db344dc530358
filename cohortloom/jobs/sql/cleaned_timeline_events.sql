SELECT e.* REPLACE (
    CASE WHEN kind != 'LAB' THEN e.numeric_value
         WHEN complete AND e.numeric_value * factor + bias BETWEEN lowest AND highest
         THEN e.numeric_value * factor + bias END AS numeric_value)
FROM timeline_events e LEFT JOIN lab_rules USING (term, numunitid)
WINDOW same_test AS (PARTITION BY kind, replace(term, '/', ''))
QUALIFY kind != 'MEASUREMENT' OR (e.numeric_value >= 0
    AND abs(e.numeric_value::DOUBLE - median(e.numeric_value::DOUBLE) OVER same_test)
        <= (3 + 1e-12) * stddev_samp(e.numeric_value::DOUBLE) OVER same_test)
