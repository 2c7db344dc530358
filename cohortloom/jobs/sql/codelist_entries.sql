SELECT * FROM (
    SELECT row_no, medicalterm AS term, list, trim(unnest(string_split(packed, ',')), ' ''"[]') AS code
    FROM codelists UNPIVOT (packed FOR list IN (medcodes, readcodelist, medcodes2, prodcodes, dmdcodes))
)
WHERE term IS NOT NULL AND code != ''
