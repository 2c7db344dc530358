WITH placed AS (
    SELECT medcodeid,
        CASE WHEN medcodeid IN (SELECT code FROM expand_codelists WHERE tier = 1) THEN 'medcodes'
             WHEN original_code IN (SELECT code FROM expand_codelists WHERE tier = 2) THEN 'readcodelist'
             WHEN medcodeid IN (SELECT code FROM expand_codelists WHERE tier = 3) THEN 'medcodes2'
             WHEN original_code IS NOT NULL THEN 'read_code_only' ELSE 'unmapped' END AS bucket
    FROM study_codes LEFT JOIN first_dictionary USING (medcodeid)
)
SELECT bucket, count(medcodeid) AS n_codes, count(medcodeid) / nullif((SELECT count(*) FROM placed), 0) AS share
FROM unnest(['medcodes', 'readcodelist', 'medcodes2', 'read_code_only', 'unmapped']) buckets(bucket)
LEFT JOIN placed USING (bucket)
GROUP BY bucket
