SELECT DISTINCT subject_id, term FROM map_observation_codes WHERE kind = 'MEDICAL' AND tier <= 3
