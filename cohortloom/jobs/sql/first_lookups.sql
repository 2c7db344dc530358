SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY list_name, code ORDER BY row_no) = 1
