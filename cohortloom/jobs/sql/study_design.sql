SELECT 'pancreas' AS study_site, NULL::DATE AS index_from
