"""Matched case-control cohorts and per-patient event timelines from health records, on Spark."""

__version__ = "0.1.0"
