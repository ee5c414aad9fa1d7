"""Structured Streaming jobs over the post topic. Each ``start_*`` function returns its running query."""
