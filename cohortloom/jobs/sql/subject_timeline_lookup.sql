SELECT subject_id, code IS NOT NULL AS found, split_dir, shard, time, code, numeric_value, numunitid
FROM multi_site_patients LEFT JOIN map_and_shard_events USING (subject_id)
