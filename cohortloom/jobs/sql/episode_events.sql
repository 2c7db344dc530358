SELECT subject_id, start_date AS time, 'START_PRESCRIPTION//' || drug AS code FROM drug_episodes
UNION ALL SELECT subject_id, end_date, 'END_PRESCRIPTION//' || drug FROM drug_episodes
