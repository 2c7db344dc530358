SELECT e_patid AS subject_id, 'observations' AS source, time, medcodeid AS raw_code, description, numeric_value,
    numunitid, label AS unit_name, NULL::BIGINT AS duration
FROM typed_observations
LEFT JOIN (SELECT medcodeid, arg_min(term, row_no) AS description FROM medical_dictionary GROUP BY ALL)
    USING (medcodeid)
LEFT JOIN first_lookups ON list_name = 'unit' AND code = numunitid::VARCHAR
UNION ALL
SELECT e_patid, 'drug_issues',
    CASE WHEN regexp_full_match(issuedate, '\d\d?/\d\d?/\d{4}') AND issuedate NOT LIKE '%/0000'
        THEN try_strptime(issuedate, '%d/%m/%Y')::DATE END,
    prodcodeid, term, NULL, NULL, NULL, duration
FROM drug_issues LEFT JOIN product_terms ON code = prodcodeid
UNION ALL
SELECT epatid, 'cancer_registry', cancerdate::DATE, site, NULL, NULL, NULL, NULL, NULL FROM cancer_registry
