WITH measured AS (
    SELECT replace(term, '/', '') AS identifier, numeric_value AS v
    FROM map_observation_codes WHERE kind = 'MEASUREMENT'
), spread AS (
    SELECT identifier, count(*) AS n, median(v) AS median, stddev_samp(v) AS std FROM measured GROUP BY identifier
)
SELECT spread.*, greatest(0, median - 3 * std) AS lower_bound, median + 3 * std AS upper_bound,
    count(*) FILTER (v >= 0 AND abs(v - median) <= (3 + 1e-12) * std) AS n_kept
FROM spread JOIN measured USING (identifier)
GROUP BY ALL
