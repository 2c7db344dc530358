SELECT *,
    CASE WHEN regexp_full_match(obsdate, '\d\d?/\d\d?/\d{4}') AND obsdate NOT LIKE '%/0000'
        THEN try_strptime(obsdate, '%d/%m/%Y')::DATE END AS time,
    CASE WHEN NOT isnan(value) AND abs(value) <= 3.4028234663852886e38 THEN value END AS numeric_value
FROM observations
