WITH everyone AS (
    SELECT subject_id, (subject_id IN (SELECT epatid FROM cancer_registry))::INT AS is_case FROM first_patients
), divided AS (
    SELECT *, row_number() OVER (PARTITION BY is_case ORDER BY md5('42:' || subject_id)) AS place,
        ceil(count(*) OVER (PARTITION BY is_case) / 5) AS held_out,
        CASE WHEN place <= ceil(held_out / 2) THEN 'test' WHEN place <= held_out THEN 'val' ELSE 'train' END AS split
    FROM everyone
)
SELECT subject_id, is_case, split,
    CASE split WHEN 'val' THEN 'tuning' WHEN 'test' THEN 'held_out' ELSE split END AS split_dir,
    ((row_number() OVER (PARTITION BY split ORDER BY subject_id) - 1) // 1000)::INT AS shard
FROM divided
