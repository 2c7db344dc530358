WITH usable AS (
    SELECT list_name, code, arg_min(label, row_no) AS label FROM lookups WHERE trim(label, ' ') != '' GROUP BY ALL
)
SELECT subject_id, time, e.code, numeric_value, coalesce(lab.label, other.label, term) AS label,
    coalesce(lab.list_name, other.list_name, 'term') AS label_source
FROM cleaned_timeline_events e
LEFT JOIN usable lab ON lab.list_name = 'lab_label' AND lab.code = term
LEFT JOIN usable other ON other.list_name = 'term_label' AND other.code = term
