WITH scoped AS (
    SELECT *, unnest(['all', split]) AS scope FROM build_subject_info
), levels AS (
    SELECT scope, is_case, unnest(['gender', 'birth_decade', 'region', 'ethnicity']) AS variable,
        unnest([gender::VARCHAR, (floor(yob / 10) * 10)::INT::VARCHAR, region, ethnicity]) AS value
    FROM scoped
), sizes AS (
    SELECT scope, nullif(sum(is_case), 0) AS all_cases, nullif(sum(1 - is_case), 0) AS all_controls
    FROM scoped GROUP BY scope
)
SELECT scope, variable, coalesce(value, '(missing)') AS level,
    count(*) FILTER (is_case = 1) AS n_cases, count(*) FILTER (is_case = 0) AS n_controls,
    n_cases / all_cases AS case_share, n_controls / all_controls AS control_share,
    (case_share - control_share)
        / nullif(sqrt((case_share * (1 - case_share) + control_share * (1 - control_share)) / 2), 0) AS std_diff
FROM levels JOIN sizes USING (scope)
GROUP BY scope, variable, level, all_cases, all_controls
