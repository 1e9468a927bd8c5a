"""Incremental jobs that update stored order lines and their reports from a change feed."""
