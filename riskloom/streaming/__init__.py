"""Structured Streaming jobs that run the feature plans on incoming files."""
