"""Audits and descriptive statistics over records, cohorts and timelines."""
