WITH claims AS (
    SELECT code AS medcodeid, term, if(list = 'medcodes', 1, 3) AS tier, row_no
    FROM codelist_entries WHERE list IN ('medcodes', 'medcodes2')
    UNION ALL
    SELECT medcodeid, term, 2, row_no
    FROM codelist_entries JOIN first_dictionary ON list = 'readcodelist' AND code = read_code
)
SELECT medcodeid, list_sort(list(DISTINCT term)) AS terms, first(term ORDER BY tier, row_no) AS winning_term,
    (SELECT count(*) FROM observations o WHERE o.medcodeid = claims.medcodeid) AS n_observations
FROM claims GROUP BY medcodeid HAVING count(DISTINCT term) > 1
