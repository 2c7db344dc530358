WITH walked AS (
    SELECT * FROM study_codes LEFT JOIN first_dictionary USING (medcodeid) LEFT JOIN icd10_targets USING (concept)
)
SELECT step, count(medcodeid) AS n_codes, coalesce(sum(n_events), 0)::BIGINT AS n_events
FROM unnest(['checked', 'with_concept', 'with_map_row', 'meaningful']) steps(step)
LEFT JOIN walked ON CASE step WHEN 'checked' THEN true WHEN 'with_concept' THEN concept IS NOT NULL
    WHEN 'with_map_row' THEN meaningful IS NOT NULL ELSE meaningful END
GROUP BY step
