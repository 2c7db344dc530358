WITH known AS (
    SELECT e_patid AS subject_id, time, code, split_part(code, '//', 1) AS kind, term, numunitid,
        if(is_lifestyle, NULL, numeric_value) AS reading
    FROM coded_observations LEFT JOIN (SELECT DISTINCT term, true AS is_lifestyle FROM lifestyle_terms) USING (term)
    WHERE code IS NOT NULL AND time BETWEEN '2014-01-01' AND '2019-01-01' AND (enterdate > '2019-01-01') IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY subject_id, if(is_lifestyle, NULL, time), kind, term
        ORDER BY time, reading IS NULL, code, reading, numunitid NULLS LAST) = 1
), bounds AS (
    SELECT replace(term, '/', '') AS identifier, median(numeric_value::DOUBLE) AS middle,
        (3 + 1e-12) * stddev_samp(numeric_value::DOUBLE) AS reach
    FROM timeline_events WHERE kind = 'MEASUREMENT' GROUP BY ALL
), cleaned AS (
    SELECT subject_id, reading IS NOT NULL
        AND (kind != 'LAB' OR complete AND reading::FLOAT * factor + bias BETWEEN lowest AND highest) IS TRUE AS valued
    FROM known LEFT JOIN lab_rules USING (term, numunitid) LEFT JOIN bounds ON identifier = replace(term, '/', '')
    WHERE kind != 'MEASUREMENT' OR reading::FLOAT >= 0 AND abs(reading::FLOAT::DOUBLE - middle) <= reach
)
SELECT subject_id, count(valued) AS n_events, count(*) FILTER (valued) AS n_valued,
    subject_id IN (SELECT epatid FROM cancer_registry
        WHERE site = 'pancreas' AND cancerdate::DATE - DATE '2019-01-01' BETWEEN 1 AND 180) AS diagnosed
FROM first_patients LEFT JOIN cleaned USING (subject_id)
WHERE subject_id NOT IN (SELECT epatid FROM cancer_registry WHERE (cancerdate::DATE > '2019-01-01') IS NOT TRUE)
GROUP BY subject_id
