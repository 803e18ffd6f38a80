"""Structured Streaming jobs: topic sources, repeatable sinks and the live report jobs."""
