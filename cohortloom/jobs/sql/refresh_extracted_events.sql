WITH marked AS (
    SELECT subject_id, is_case, time, window_start, window_end,
        enterdate IS NULL OR enterdate < '2022-01-01' AS is_first,
        max(time) FILTER (is_first) OVER (PARTITION BY subject_id) AS last_of_first
    FROM typed_observations JOIN subject_windows ON subject_id = e_patid
), kept AS (
    SELECT subject_id, is_case, (time BETWEEN window_start AND window_end) IS TRUE AS after,
        (is_first AND CASE is_case WHEN 1 THEN after
            ELSE time BETWEEN last_of_first - INTERVAL 6 YEAR AND last_of_first - INTERVAL 1 YEAR END) IS TRUE AS before
    FROM marked
)
SELECT subject_id, is_case, count(*) FILTER (before) AS n_before, count(*) FILTER (after) AS n_after,
    count(*) FILTER (after AND NOT before) AS n_added, count(*) FILTER (before AND NOT after) AS n_removed
FROM kept GROUP BY ALL HAVING n_added + n_removed > 0
