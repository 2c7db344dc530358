SELECT * EXCLUDE (n_rows, n_values) FROM dedupe_same_day_events WHERE time IS NOT NULL
