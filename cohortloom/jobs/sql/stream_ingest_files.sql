SELECT source_id AS subject_id, count(*) AS n_rows, count(value) AS n_valued, min(time) AS first_time,
    max(time) AS last_time
FROM ingest_observation_files
WHERE id_source = 'e_patid'
    AND file_name IN (SELECT max(file_name) FROM source_files WHERE kind = 'observation' GROUP BY text_content)
GROUP BY source_id
