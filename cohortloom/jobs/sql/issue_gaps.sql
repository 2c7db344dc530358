SELECT *, time - lag(time) OVER (PARTITION BY subject_id, drug ORDER BY time) AS gap FROM episode_issues
