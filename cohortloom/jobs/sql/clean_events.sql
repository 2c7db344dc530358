SELECT * EXCLUDE (numunitid, kind, term) FROM cleaned_timeline_events
