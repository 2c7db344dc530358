SELECT subject_id, time, term, numunitid, numeric_value::FLOAT AS raw_value,
    CASE WHEN complete AND raw_value * factor + bias BETWEEN lowest AND highest
        THEN raw_value * factor + bias END AS clean_value,
    CASE WHEN complete IS NULL THEN 'no_rule' WHEN NOT complete THEN 'incomplete_rule'
         WHEN clean_value IS NULL THEN 'out_of_range' ELSE 'ok' END AS status
FROM map_observation_codes LEFT JOIN lab_rules USING (term, numunitid)
WHERE kind = 'LAB' AND numeric_value IS NOT NULL
