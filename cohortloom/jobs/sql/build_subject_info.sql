WITH tumour AS (
    SELECT epatid AS subject_id, cancerdate::DATE AS cancerdate, site
    FROM cancer_registry JOIN study_design ON true
    QUALIFY row_number() OVER (PARTITION BY epatid ORDER BY
        (site = study_site AND cancerdate >= coalesce(index_from, '0001-01-01')) IS NOT TRUE,
        cancerdate::DATE NULLS LAST, site NULLS LAST) = 1
), ranked AS (
    SELECT subject_id, is_case,
        row_number() OVER (PARTITION BY is_case ORDER BY md5('42:' || subject_id)) AS place,
        ceil(count(*) OVER (PARTITION BY is_case) / 5) AS held_out
    FROM study_members
)
SELECT subject_id, is_case, tumour.cancerdate, site, e_pracid, regions.label AS region, p.gender,
    year(dobdate)::INT AS yob, resolved.ethnicity, imd, smokingstatus,
    CASE WHEN place <= ceil(held_out / 2) THEN 'test' WHEN place <= held_out THEN 'val' ELSE 'train' END AS split
FROM ranked
LEFT JOIN tumour USING (subject_id)
LEFT JOIN first_patients p USING (subject_id)
LEFT JOIN resolve_ethnicity resolved USING (subject_id)
LEFT JOIN study_case_list ON epatid = subject_id
LEFT JOIN first_lookups regions ON list_name = 'region' AND code = e_pracid::VARCHAR
