WITH files AS (
    SELECT file_name, regexp_split_to_array(regexp_replace(text_content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM source_files WHERE kind = 'observation'
), numbered AS (
    SELECT file_name, [trim(name, ' ') FOR name IN string_split(lines[1], chr(9))] AS names,
        generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
)
SELECT file_name, line_no, names, string_split(line, chr(9)) AS fields FROM numbered WHERE line_no > 1 AND line != ''
