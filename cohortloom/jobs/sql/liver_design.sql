SELECT 'liver' AS study_site, DATE '2011-01-01' AS index_from
