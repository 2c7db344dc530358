SELECT referencedcomponentid AS concept, maptarget AS target, (maptarget NOT IN ('#NIS', '#NC')) IS TRUE AS meaningful
FROM icd10_map
WHERE active = 1
QUALIFY row_number() OVER (PARTITION BY concept ORDER BY mapgroup NULLS FIRST, mappriority NULLS FIRST, row_no) = 1
