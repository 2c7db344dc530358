SELECT e_patid AS subject_id, e_pracid, gender, yob, dobdate, gen_ethnicity
FROM patients
QUALIFY row_number() OVER (PARTITION BY e_patid ORDER BY row_no) = 1
