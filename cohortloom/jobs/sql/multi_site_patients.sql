SELECT epatid AS subject_id FROM cancer_registry GROUP BY epatid HAVING count(DISTINCT site) > 1
