"""Models fitted to records and timelines."""
