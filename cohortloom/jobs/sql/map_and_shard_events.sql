SELECT * EXCLUDE (kind, term) FROM timeline_events
