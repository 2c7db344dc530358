WITH picked AS (
    SELECT file_name, line_no,
        CASE WHEN 'e_patid' IN names THEN 'e_patid' WHEN 'e_pracid' IN names THEN 'e_pracid'
             WHEN 'consid' IN names THEN 'consid' END AS id_source,
        fields[list_position(names, id_source)] AS id,
        fields[list_position(names, 'obsdate')] AS day,
        nullif(fields[list_position(names, 'medcodeid')], '') AS medcodeid,
        nullif(fields[list_position(names, 'value')], '') AS amount,
        nullif(fields[list_position(names, 'numunitid')], '') AS unit
    FROM observation_file_lines WHERE len(fields) = len(names)
)
SELECT file_name, line_no, id_source, try_cast(id AS BIGINT) AS source_id,
    CASE WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') AND day NOT LIKE '%/0000'
        THEN try_strptime(day, '%d/%m/%Y')::DATE END AS time,
    medcodeid, try_cast(amount AS DOUBLE) AS value, try_cast(unit AS BIGINT) AS numunitid
FROM picked
WHERE regexp_full_match(id, '\d{1,18}') AND regexp_full_match(coalesce(unit, '0'), '\d{1,18}')
    AND regexp_full_match(coalesce(amount, '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
