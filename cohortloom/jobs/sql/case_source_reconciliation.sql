WITH listed AS (
    SELECT epatid, site, listed_date, true AS in_list
    FROM dated_case_list UNPIVOT (flag FOR site IN (pancreas, liver, lung, colorectal, stomach))
    WHERE flag = 1
    QUALIFY row_number() OVER (PARTITION BY epatid, site ORDER BY row_no) = 1
), registered AS (
    SELECT epatid, site, min(cancerdate)::DATE AS registry_date, true AS in_registry
    FROM cancer_registry WHERE site IN ('pancreas', 'liver', 'lung', 'colorectal', 'stomach') GROUP BY epatid, site
)
SELECT epatid AS subject_id, site, listed_date, registry_date, (listed_date - registry_date)::INT AS gap_days,
    CASE WHEN in_registry IS NULL THEN 'list_only' WHEN in_list IS NULL THEN 'registry_only'
         WHEN gap_days IS NULL THEN 'undated' WHEN gap_days = 0 THEN 'agree' ELSE 'date_differs' END AS status
FROM listed FULL JOIN registered USING (epatid, site)
