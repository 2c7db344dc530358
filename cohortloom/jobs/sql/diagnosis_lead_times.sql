WITH diagnoses AS (
    SELECT epatid AS subject_id, site, min(cancerdate)::DATE AS diagnosed
    FROM cancer_registry WHERE site IS NOT NULL GROUP BY ALL
), onsets AS (
    SELECT subject_id, term, min(time) AS onset
    FROM map_observation_codes WHERE kind = 'MEDICAL' AND tier <= 3 GROUP BY ALL
)
SELECT site, term, count(*) AS n_patients, count(*) FILTER (diagnosed - onset <= 90) AS n_last_90_days,
    median((diagnosed - onset)::DOUBLE) AS median_lead
FROM diagnoses JOIN onsets USING (subject_id)
WHERE diagnosed - onset BETWEEN 0 AND 730
GROUP BY ALL
