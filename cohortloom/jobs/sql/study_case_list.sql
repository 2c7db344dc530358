SELECT * FROM predefined_cases QUALIFY row_number() OVER (PARTITION BY epatid ORDER BY row_no) = 1
