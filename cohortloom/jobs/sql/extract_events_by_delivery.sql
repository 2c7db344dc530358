SELECT * FROM extract_events
