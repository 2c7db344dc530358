WITH supplied AS (
    SELECT subject_id, drug, time, time + greatest(coalesce(duration, 60), 0) AS supply_end,
        time > 14 + max(supply_end) OVER (PARTITION BY subject_id, drug ORDER BY time
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_break
    FROM map_drug_issues
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY subject_id, drug ORDER BY time) AS spell FROM supplied
)
SELECT subject_id, drug, min(time) AS start_date, max(supply_end) AS end_date, count(*) AS n_issues
FROM numbered GROUP BY subject_id, drug, spell
