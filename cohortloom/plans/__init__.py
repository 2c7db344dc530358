"""End-to-end study pipelines built from operators, run either lazily or in stages with persisted outputs."""
