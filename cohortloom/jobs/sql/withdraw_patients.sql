WITH opted_out AS (SELECT e_patid AS subject_id FROM patients GROUP BY ALL HAVING count(*) > 1),
stage_rows AS (
    SELECT '1' AS stage, subject_id FROM define_cohort_predefined
    UNION ALL SELECT '2', subject_id FROM build_subject_info
    UNION ALL SELECT '3a', e_patid FROM extract_events
    UNION ALL SELECT '3b', subject_id FROM sort_events
    UNION ALL SELECT '3c', subject_id FROM map_and_shard_events
    UNION ALL SELECT '5', subject_id FROM clean_events),
sides AS (
    SELECT subject_id, time, code, 1 AS n_old, if(kind = 'MEASUREMENT', 0, 1) AS n_new
    FROM cleaned_timeline_events ANTI JOIN opted_out USING (subject_id)
    UNION ALL
    SELECT subject_id, time, code, 0, 1
    FROM timeline_events ANTI JOIN opted_out USING (subject_id) WHERE kind = 'MEASUREMENT'
    WINDOW same_test AS (PARTITION BY replace(term, '/', ''))
    QUALIFY numeric_value >= 0 AND abs(numeric_value::DOUBLE - median(numeric_value::DOUBLE) OVER same_test)
        <= (3 + 1e-12) * stddev_samp(numeric_value::DOUBLE) OVER same_test),
compared AS (SELECT subject_id, sum(n_old) AS n_old, sum(n_new) AS n_new FROM sides GROUP BY subject_id, time, code)
SELECT stage, subject_id, true AS withdrawn, count(*) AS n_removed, 0::BIGINT AS n_added, 0::BIGINT AS n_left
FROM stage_rows SEMI JOIN opted_out USING (subject_id) GROUP BY stage, subject_id
UNION ALL
SELECT '5', subject_id, false,
    sum(greatest(n_old - n_new, 0))::BIGINT, sum(greatest(n_new - n_old, 0))::BIGINT, sum(n_new)::BIGINT
FROM compared GROUP BY subject_id HAVING bool_or(n_old != n_new)
