SELECT *,
    CASE WHEN regexp_full_match(cancerdate, '\d\d[A-Za-z]{3}\d{4}') AND cancerdate NOT LIKE '%0000'
        THEN try_strptime(cancerdate, '%d%b%Y')::DATE END AS listed_date
FROM predefined_cases
