SELECT medcodeid, arg_min(cleansedreadcode, row_no) AS read_code, arg_min(originalreadcode, row_no) AS original_code,
    arg_min(snomedctconceptid, row_no) AS concept,
    CASE WHEN NOT regexp_matches(read_code, '^(0|9|EMI|\^ES)') THEN left(read_code, 3) || '..00' END AS heading
FROM medical_dictionary
WHERE medcodeid IS NOT NULL
GROUP BY medcodeid
