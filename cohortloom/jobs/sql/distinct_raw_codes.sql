SELECT medcodeid, count(*) AS n_events FROM observations WHERE medcodeid IS NOT NULL GROUP BY medcodeid
