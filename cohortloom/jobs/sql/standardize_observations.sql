SELECT e_patid AS subject_id, time, 'medcodeid//' || medcodeid AS code, numeric_value, numunitid
FROM typed_observations
