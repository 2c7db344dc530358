SELECT subject_id, term, time, code, NULL::DOUBLE AS numeric_value, numunitid,
    count(*) OVER (PARTITION BY subject_id, term) AS n_events
FROM map_observation_codes SEMI JOIN lifestyle_terms USING (term)
QUALIFY row_number() OVER (PARTITION BY subject_id, term ORDER BY time NULLS FIRST, code, numunitid NULLS LAST) = 1
