WITH units AS (
    SELECT term, numunitid, count(*) AS n, count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'out_of_range') AS n_out_of_range,
        count(*) FILTER (status IN ('no_rule', 'incomplete_rule')) AS n_without_rule,
            median(raw_value::DOUBLE) AS median
    FROM convert_lab_units GROUP BY ALL
), target AS (
    SELECT * FROM units WHERE numunitid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY n DESC, numunitid) = 1
)
SELECT units.*, target.numunitid AS target_unit, target.median / nullif(units.median, 0) AS suggested_factor
FROM units LEFT JOIN target USING (term)
