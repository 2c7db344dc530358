WITH coded AS (
    SELECT code, arg_min(label, row_no) AS label
    FROM lookups WHERE list_name = 'ethnicity' AND label IS NOT NULL GROUP BY code
)
SELECT e_patid AS subject_id, label AS observed_ethnicity
FROM typed_observations JOIN coded ON code = medcodeid
QUALIFY row_number() OVER (PARTITION BY e_patid ORDER BY time NULLS LAST, medcodeid) = 1
