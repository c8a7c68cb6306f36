"""Structured Streaming jobs that keep model summaries current as facts land."""
