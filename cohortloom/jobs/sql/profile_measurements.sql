WITH sorted AS (
    SELECT replace(term, '/', '') AS identifier, numunitid, list_sort(list(numeric_value::DOUBLE)) AS v,
        [v[floor((len(v) - 1) * (tenth / 10) + 0.5)::INT + 1] FOR tenth IN range(1, 10)] AS q
    FROM timeline_events WHERE numeric_value IS NOT NULL AND numunitid IS NOT NULL
    GROUP BY 1, 2
)
SELECT identifier, numunitid, len(v) AS count, v[1] AS min, v[-1] AS max, list_avg(v) AS mean,
    q[1] AS quantile_10, q[2] AS quantile_20, q[3] AS quantile_30, q[4] AS quantile_40, q[5] AS quantile_50,
    q[6] AS quantile_60, q[7] AS quantile_70, q[8] AS quantile_80, q[9] AS quantile_90
FROM sorted
