SELECT subject_id,
    coalesce(listed.ethnicity, nullif(gen_ethnicity, 'Unknown'), observed_ethnicity, 'Unknown') AS ethnicity,
    CASE WHEN listed.ethnicity IS NOT NULL THEN 'predefined' WHEN gen_ethnicity != 'Unknown' THEN 'hospital'
         WHEN observed_ethnicity IS NOT NULL THEN 'observation' ELSE 'none' END AS source
FROM first_patients
LEFT JOIN first_ethnicity USING (subject_id)
LEFT JOIN study_case_list listed ON epatid = subject_id
