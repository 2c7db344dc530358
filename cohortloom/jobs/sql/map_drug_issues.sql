SELECT subject_id, time, 'PRESCRIPTION//' || term || '//' || products.code AS code, split_part(term, '/', 1) AS drug,
    duration
FROM standardize_drug_issues issues JOIN product_terms products ON issues.code = 'prodcodeid//' || products.code
