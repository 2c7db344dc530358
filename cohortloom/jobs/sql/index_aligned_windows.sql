SELECT case_id, control_id, (own.window_end - theirs.window_end)::INT AS shift_days,
    CASE WHEN shift_days IS NOT NULL THEN greatest(0,
        least(own.window_end, theirs.window_end) - greatest(own.window_start, theirs.window_start) + 1)::INT
            END AS overlap_days,
    (SELECT count(*) FROM standardize_observations
     WHERE subject_id = control_id AND time BETWEEN own.window_start AND own.window_end) AS n_own,
    (SELECT count(*) FROM standardize_observations
     WHERE subject_id = control_id AND time BETWEEN theirs.window_start AND theirs.window_end) AS n_aligned
FROM match_controls
JOIN subject_windows own ON own.subject_id = control_id
JOIN subject_windows theirs ON theirs.subject_id = case_id
