SELECT subject_id AS e_patid, time, numunitid, 'medcodeid//' || medcodeid AS code, value AS numeric_value
FROM ingest_observation_files JOIN build_subject_info ON id_source = 'e_patid' AND subject_id = source_id
WINDOW own AS (PARTITION BY subject_id)
QUALIFY CASE is_case WHEN 1 THEN time BETWEEN cancerdate - INTERVAL 5 YEAR AND cancerdate
    ELSE time BETWEEN max(time) OVER own - INTERVAL 6 YEAR AND max(time) OVER own - INTERVAL 1 YEAR END
