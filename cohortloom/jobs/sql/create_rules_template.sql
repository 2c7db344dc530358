SELECT 'MedicalTerm' AS identifiertype, identifier, numunitid AS unitid, label AS unitname, mean,
    '' AS targetunit, '' AS conversionfactor, '' AS validmin, '' AS validmax, count, min, max, quantile_10, quantile_90
FROM profile_measurements LEFT JOIN first_lookups ON list_name = 'unit' AND code = numunitid::VARCHAR
WHERE identifier IN ('height', 'weight', 'bmi')
    OR identifier IN (SELECT term FROM expand_codelists WHERE mapped_code LIKE 'LAB//%')
