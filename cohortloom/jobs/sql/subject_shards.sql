SELECT subject_id, CASE split WHEN 'val' THEN 'tuning' WHEN 'test' THEN 'held_out' ELSE split END AS split_dir,
    ((row_number() OVER (PARTITION BY split ORDER BY subject_id) - 1) // 1000)::INT AS shard
FROM build_subject_info
