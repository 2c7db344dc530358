SELECT cleansedreadcode AS code, term
FROM medical_dictionary
WHERE (code LIKE '_....00' OR code LIKE '__...00' OR code LIKE '___..00') AND code[1] NOT IN ('0', '9')
