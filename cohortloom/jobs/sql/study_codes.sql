SELECT substr(code, 12) AS medcodeid, count(*) AS n_events FROM extract_events WHERE code IS NOT NULL GROUP BY code
