SELECT o.*, d.read_code, d.medcodeid IS NOT NULL AS in_dictionary,
    coalesce(a.term, b.term, c.term, heading) AS term,
    coalesce(a.tier, b.tier, c.tier, 4) AS tier,
    coalesce(a.mapped_code, b.mapped_code, c.mapped_code,
        if(numeric_value IS NULL, 'MEDICAL', 'MEASUREMENT') || '//' || heading || '//' || o.medcodeid) AS code
FROM typed_observations o
LEFT JOIN first_dictionary d ON d.medcodeid = o.medcodeid
LEFT JOIN expand_codelists a ON a.tier = 1 AND a.code = o.medcodeid
LEFT JOIN expand_codelists b ON b.tier = 2 AND b.code = d.read_code
LEFT JOIN expand_codelists c ON c.tier = 3 AND c.code = o.medcodeid
