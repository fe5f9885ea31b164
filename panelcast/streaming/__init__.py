"""Structured Streaming jobs. Each processes all available data and resumes from its checkpoint when rerun."""
