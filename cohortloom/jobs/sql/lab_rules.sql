SELECT identifier AS term, unitid AS numunitid, conversionfactor::FLOAT AS factor,
    coalesce(conversionbias, 0)::FLOAT AS bias, validmin::FLOAT AS lowest, validmax::FLOAT AS highest,
    (NOT isnan(conversionfactor) AND NOT isnan(validmin) AND NOT isnan(validmax)) IS TRUE AS complete
FROM cleaning_rules
WHERE identifiertype = 'MedicalTerm'
QUALIFY row_number() OVER (PARTITION BY identifier, unitid ORDER BY row_no) = 1
